"""Broken conversations mended with the fewest edits: faulty turns go, roles alternate again.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in pairs. Turns may be kept, given another role, deleted, or inserted without text.
The cheapest edits are found by divide and conquer: what it costs to reach each of four
states from the front, and to finish from them, meets in the middle of a conversation;
the cheapest crossing splits it into two smaller problems. Of equally cheap edits those
whose initials sort first win, so every forward vector also ranks its states by the edits
that led there.

The same meeting happens on two levels. Conversations are cut into pieces of at most
``2**PIECE_BITS`` turns which tasks reduce to a four-by-four cost matrix each; the matrices of a
conversation fix the states between its pieces, and the pieces are then solved in parallel.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simtide.llm.row_streams import map_rows, stream_rows
from simtide.session import job_dir

# Turns per piece of a long conversation, as a power of two.
PIECE_BITS = 16
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Where a repaired conversation stands: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT_ROLE = "uuau"
FINISH = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40
# A state this much dearer than another can't be on a cheapest way, as any other can be left within two edits.
HOPELESS = 64

INITIALS, FAULTS = "suax", ("", "blank", "duplicate", "truncated")


class Known(dict):
    """Results of ``function`` by its arguments; a full store starts anew."""

    def __init__(self, function: Callable, size: int = 200_000) -> None:
        self.function, self.size = function, size

    def __missing__(self, arguments: tuple):
        if len(self) == self.size:
            self.clear()
        self[arguments] = found = self.function(*arguments)
        return found

    def __reduce__(self) -> tuple:
        return Known, (self.function, self.size)


def turn_moves(letter: str) -> tuple:
    """The cheapest edits ``(cost, initials)`` that take a turn from one state to another, as a matrix."""
    initial, fault = INITIALS[(ord(letter) - 65) // 4], FAULTS[(ord(letter) - 65) % 4]
    best = [[(NEVER, "")] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserts in range(3):
            done, cost = "I" * inserts, INSERT * inserts
            ways = [(cost + DELETE, done + "D", state)]
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED if fault else 0
                ways.append((cost + REROLE, done + "R", LEGAL[state, NEXT_ROLE[state]]))
                if (state, initial) in LEGAL:
                    ways.append((cost, done + "K", LEGAL[state, initial]))
            for cost_there, initials, end in ways:
                best[start][end] = min(best[start][end], (cost_there, initials))
            state = LEGAL[state, NEXT_ROLE[state]]
    return tuple(map(tuple, best))


def _ranked(found: list[tuple]) -> tuple[int, tuple]:
    """Forward vector from ``(cost, order)`` per state: the least cost, and each state's ``(extra cost, rank)``."""
    least = min(cost for cost, _ in found)
    order = sorted(key for cost, key in found if cost < NEVER)
    return least, tuple((cost - least, order.index(key)) if cost - least < HOPELESS else (NEVER, 0) for cost, key in found)


def _forward(vector: tuple, letter: str) -> tuple[int, tuple]:
    moves = MOVES[letter,]
    return _ranked([
        min((cost + moves[p][q][0], (rank, moves[p][q][1])) if max(cost, moves[p][q][0]) < NEVER else (NEVER, ()) for p, (cost, rank) in enumerate(vector))
        for q in range(4)
    ])


def _backward(vector: tuple, letter: str) -> tuple[int, tuple]:
    costs = [min(NEVER, min(move[0] + cost for move, cost in zip(row, vector))) for row in MOVES[letter,]]
    least = min(costs)
    return least, tuple(c - least if c < NEVER else NEVER for c in costs)


# Vectors are kept relative to their least cost, so the same few come back again and again.
MOVES, FORWARD, BACKWARD = Known(turn_moves), Known(_forward), Known(_backward)


def from_state(state: int) -> tuple:
    return tuple((0, 0) if s == state else (NEVER, 0) for s in range(4))


def reach(letters: str, vector: tuple) -> tuple[int, tuple]:
    """The cost of ``letters`` from the states of ``vector``: the least, and each end state's extra and rank."""
    total = 0
    for letter in letters:
        least, vector = FORWARD[vector, letter]
        total += least
    return total, vector


def crossing(forward: tuple, backward: tuple) -> int:
    """The state on the cheapest way through, and of equally cheap ones on that whose edits sort first."""
    return min((cost + rest, rank, state) for state, ((cost, rank), rest) in enumerate(zip(forward, backward)))[2]


def cheapest_edits(letters: str, start: int, end: int) -> Iterator[tuple[str, int]]:
    """Edit initials of every turn in ``letters`` and the state after it, from state ``start`` to ``end``."""
    if len(letters) == 1:
        yield MOVES[letters,][start][end][1], end
        return
    middle = len(letters) // 2
    rest = tuple(0 if s == end else NEVER for s in range(4))
    for letter in reversed(letters[middle:]):
        _, rest = BACKWARD[rest, letter]
    state = crossing(reach(letters[:middle], from_state(start))[1], rest)
    yield from cheapest_edits(letters[:middle], start, state)
    yield from cheapest_edits(letters[middle:], state, end)


def join_pieces(pieces: list[tuple[list[int], list[int]]]) -> tuple[int, list[int]]:
    """The whole cost of a conversation and the states before, between and after its pieces.

    A piece is its costs and ranks from each state to each other, row by row.
    """
    rests = [FINISH]
    for costs, _ in reversed(pieces[1:]):
        rests.append(tuple(min(NEVER, min(costs[4 * p + q] + rests[-1][q] for q in range(4))) for p in range(4)))
    total, vector, states = 0, from_state(START), [START]
    for (costs, ranks), rest in zip(pieces, reversed(rests)):
        least, vector = _ranked([
            min((cost + costs[4 * p + q], (rank, ranks[4 * p + q])) if max(cost, costs[4 * p + q]) < NEVER else (NEVER, ()) for p, (cost, rank) in enumerate(vector))
            for q in range(4)
        ])
        total += least
        states.append(crossing(vector, rest))
    return total + vector[states[-1]][0] + FINISH[states[-1]], states


PIECE_SCHEMA = "conv_id long, piece long, first long, borders string, costs array<long>, ranks array<long>, counts array<long>"
PLAN_SCHEMA = "conv_id long, cost long, counts array<long>, pieces array<struct<piece:long,first:long>>, states array<long>"
EDIT_SCHEMA = "conv_id long, piece long, first long, edits array<string>, ends array<long>, finish array<string>"


def _is_illegal(before: str, after: str) -> bool:
    first, second = (INITIALS[(ord(letter) - 65) // 4] for letter in (before, after))
    return first + second not in ("su", "ua", "au")


def _measure(conv_id: int | None, piece: int, first: int, letters: str) -> tuple:
    """What a piece costs from each state to each other, and how many faults of each kind it has."""
    reached = [reach(letters, from_state(state)) for state in range(4)]
    costs = [min(NEVER, total + cost) for total, ends in reached for cost, _ in ends]
    ranks = [rank for _, ends in reached for _, rank in ends]
    faults = Counter((ord(letter) - 65) % 4 for letter in letters)
    return conv_id, piece, first, letters[0] + letters[-1], costs, ranks, [*(faults[n] for n in (1, 2, 3)), sum(map(_is_illegal, letters, letters[1:]))]


def _plan(conv_id: int | None, pieces: list) -> tuple:
    """The cost of a conversation and the states between its pieces."""
    cost, states = join_pieces([(p["costs"], p["ranks"]) for p in pieces])
    counts = [sum(column) for column in zip(*(p["counts"] for p in pieces))]
    counts[-1] += sum(_is_illegal(a["borders"][-1], b["borders"][0]) for a, b in zip(pieces, pieces[1:]))
    return conv_id, cost, counts, [(p["piece"], p["first"]) for p in pieces], states


def _edit(conv_id: int | None, piece: int, first: int, letters: str, start: int, end: int, is_last: bool) -> tuple:
    edits, ends = zip(*cheapest_edits(letters, start, end))
    missing = FINISH[end] // INSERT if is_last else 0
    return conv_id, piece, first, edits, ends, ["user", "assistant"][2 - missing:]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Store ``turns`` (``conv_id, turn, role, text``) in order and return them, each with its ``place``.

    Turns are ordered by ``turn`` (null first), role and text; null roles and texts are empty.
    """
    path = job_dir(turns.sparkSession, "turns")
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    # Ranges are cut by short keys, as Spark samples them on the driver.
    dealt = rows.repartitionByRange("conv_id", "turn", F.substring("role", 1, 32), F.substring("text", 1, 64))
    visible = F.rtrim("text", F.lit(BLANKS))
    dealt.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "*", F.monotonically_increasing_id().alias("place"), (visible == "").alias("is_blank"),
        F.substring(visible, -1, 1).isin(".", "!", "?").alias("is_ended"),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"),
    ).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def turn_faults(ordered: DataFrame) -> DataFrame:
    """The first fault of every turn of :func:`ordered_turns`: ``conv_id, place, initial, fault``.

    A turn is blank without any visible character, a duplicate where the conversation had its
    role and text before, and truncated unless it ends in ``.``, ``!`` or ``?``.
    """
    first = ordered.filter("NOT is_blank").groupBy("conv_id", "content").agg(F.min("place").alias("place"))
    found = F.when(F.col("is_blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("is_ended"), "truncated")
    return ordered.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "is_blank", "is_ended").join(
        first.select("place", F.lit(True).alias("is_first")), "place", "left"
    ).select("conv_id", "place", "initial", F.coalesce(found, F.lit("")).alias("fault"))


def _letter() -> Column:
    """A turn's role initial and fault as one letter, see :func:`turn_moves`."""

    def place_in(column: str, values: tuple | str, otherwise: int) -> Column:
        return F.coalesce(*(F.when(F.col(column) == value, at) for at, value in enumerate(values)), F.lit(otherwise))

    return F.char(65 + 4 * place_in("initial", INITIALS[:3], 3) + place_in("fault", FAULTS, 0))


def plan_repairs(ordered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation of :func:`ordered_turns`.

    Returns conversations (``conv_id, blank, duplicate, truncated, illegal, cost, audit``: turns
    by first fault, neighbouring roles that may not follow each other, the whole cost, and the
    initials of all edits in order) and pieces (``conv_id, first, edits, ends, finish``: from
    place ``first`` on, the edits of each turn, the state after it, and roles added at the end).
    """
    spark = ordered.sparkSession
    path = job_dir(spark, "turn_repair")
    in_order = F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter"))))
    turn_faults(ordered).groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.transform(in_order, lambda t: t["letter"]), "").alias("letters"), F.min("place").alias("first")
    ).write.parquet(f"{path}/letters")
    letters = spark.read.parquet(f"{path}/letters")
    measured = map_rows(letters.select("conv_id", "piece", "first", "letters"), _measure, PIECE_SCHEMA)
    together = measured.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "first", "borders", "costs", "ranks", "counts"))).alias("pieces")
    )
    map_rows(together, _plan, PLAN_SCHEMA).write.parquet(f"{path}/plans")
    plans = spark.read.parquet(f"{path}/plans")
    at = F.col("at")
    states = plans.select("states", (F.size("pieces") - 1).alias("last"), F.posexplode("pieces").alias("at", "own")).select(
        F.col("own.piece").alias("piece"), F.col("own.first").alias("first"), F.get("states", at).alias("start"), F.get("states", at + 1).alias("end"), (at == F.col("last")).alias("is_last")
    )
    bounded = letters.join(states, ["piece", "first"]).select("conv_id", "piece", "first", "letters", "start", "end", "is_last")
    map_rows(bounded, _edit, EDIT_SCHEMA).write.parquet(f"{path}/edits")
    edits = spark.read.parquet(f"{path}/edits")
    initials = F.concat(F.array_join("edits", ""), F.repeat(F.lit("I"), F.size("finish")))
    audits = edits.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", initials.alias("initials")))).alias("parts")).select(
        F.col("conv_id").alias("_id"), F.array_join(F.transform("parts", lambda p: p["initials"]), "").alias("audit")
    )
    counts = [F.get("counts", F.lit(n)).alias(name) for n, name in enumerate((*FAULTS[1:], "illegal"))]
    conversations = plans.join(audits, F.col("conv_id").eqNullSafe(F.col("_id"))).select("conv_id", *counts, "cost", "audit")
    return conversations, edits.drop("piece")


def repaired_turns(ordered: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id, place, step, edit, role, text``, in the order of ``place`` and ``step``.

    ``edit`` is ``Keep``, ``Rerole`` or ``Insert``; deleted turns are gone.
    """
    none = F.array().cast("array<string>")
    each = pieces.select("first", "finish", (F.size("edits") - 1).alias("last"), F.posexplode(F.arrays_zip("edits", "ends")).alias("at", "turn")).select(
        (F.col("first") + F.col("at")).alias("place"), F.col("turn.edits").alias("edits"), F.col("turn.ends").alias("state"),
        F.when(F.col("at") == F.col("last"), F.col("finish")).otherwise(none).alias("finish"),
    )
    done, inserts = F.substring("edits", -1, 1), F.length("edits") - 1
    is_user = F.col("state") == USER
    # The last inserted turn led to the state before the turn's own role, which is the other one.
    last_is_user = F.when(done == "D", is_user).otherwise(~is_user)
    inserted = F.when(inserts == 0, none).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(inserts, F.lit(1))), lambda i: F.when(((inserts - i) % 2 == 0) == last_is_user, "user").otherwise("assistant")
    ))

    def added(roles: Column) -> Column:
        return F.transform(roles, lambda role: F.struct(F.lit("Insert").alias("edit"), role.alias("role"), F.lit("").alias("text")))

    named = F.when(done == "K", F.col("role")).when(is_user, "user").otherwise("assistant")
    own = F.array(F.struct(F.when(done == "K", "Keep").otherwise("Rerole").alias("edit"), named.alias("role"), F.col("text")))
    steps = F.concat(added(inserted), F.filter(own, lambda _: done != "D"), added(F.col("finish")))
    return ordered.select("conv_id", "place", "role", "text").join(each, "place").select(
        "conv_id", "place", F.posexplode(steps).alias("step", "turn")
    ).select("conv_id", "place", "step", "turn.*")


def _digests(lines: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, own in groupby(lines, key=lambda line: line[0]):
        found = hashlib.sha256(next(own)[1].encode())
        for _, line in own:
            found.update(b"\n" + line.encode())
        yield conv_id, found.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with every conversation of ``turns`` and what its cheapest repair is.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated, illegal,
    cost, audit, repaired_sha256`` (of the ``role:text`` lines of the mended conversation).
    Conversations named in ``conversations`` without a turn are reported as empty. Turns without
    a ``conv_id`` form one conversation, repeated rows are duplicates, other columns are ignored,
    and a table without rows gives none.
    """
    ordered = ordered_turns(turns)
    plans, pieces = plan_repairs(ordered)
    numbers = ordered.select("conv_id", "turn").distinct().groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    lines = repaired_turns(ordered, pieces).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    digests = stream_rows(lines.select("conv_id", F.concat("role", F.lit(":"), "text")), _digests, "conv_id long, repaired_sha256 string")
    report = (turns if conversations is None else conversations).select("conv_id").distinct()
    for part in (numbers, plans, digests):
        part = part.withColumnRenamed("conv_id", "_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *FAULTS[1:], "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
