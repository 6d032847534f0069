"""Web archives and embedding links on small made-up rows."""

import base64
import hashlib

import numpy as np

from simtide.llm import embedding_links, warc


def test_archive_round_trip_rejects_magic_inside_payloads(spark, scratch):
    # Made-up pages: one quotes a whole archive record, two are equal, one has neither URL nor content.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    html = {1: "same", 2: "same", 3: f"<p>{inner}</p>{inner}", 4: inner, 5: None, 6: "é\r\n\r\nx" * 500, 7: "WARC/1.0\r\n"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://x/{i}\r\n", h, "x") for i, h in html.items()], "page_id long, url string, html string, value string")
    warc.write_archive(pages.coalesce(2), f"{scratch}/archive")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")  # so that files are split between tasks
    try:
        rows = warc.read_archive(spark, f"{scratch}/archive").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {int(r["record_id"][10:-1]): r for r in rows}
    assert len(rows) == len(html)
    for i, text in html.items():
        data = (text or "").encode()
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: "<urn:page:1>"}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[0] + 0.08 * rng.normal(size=(60, 16))
    x[200:210] = x[1]
    labels = [i % 2 if 100 > i > 1 else 0 for i in range(300)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [None, *[1.0] * 15], 0), (303, [float("nan")] * 16, 0), (304, x[0].tolist(), None), (305, [], 0), (306, [1.0], 0)]
    rows = [*((i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels, strict=True))), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    found = {r["vec_id"]: r for r in embedding_links.linked_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(300)] == (linked.sum(1) - 1).tolist()
    assert all(found[i]["component_id"] == np.flatnonzero(linked[i])[0] for i in range(300) if i not in range(100, 160))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(300, 307))


def test_groups_of_near_copies_are_linked_with_each_other(spark):
    """Two groups in each label, larger than a neighbour list, whose vectors are nearest to their own group."""
    rng = np.random.default_rng(6)
    rows = []
    for label in range(5):
        a, b = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        for centre in (a, 0.945 * a + np.sqrt(1 - 0.945**2) * b):
            rows += [(len(rows) + i, (centre + 0.002 * rng.normal(size=32)).tolist(), label) for i in range(25)]
    found = embedding_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (49, i // 50 * 50) for i in range(250)}


def test_audit_sees_rare_losses(spark):
    """One lost pair among 3,000 vectors, and small groups split beside a large whole one."""
    x = np.random.default_rng(7).normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[2999] = x[2998]
    schema = "id long, label long, unit binary, component long"
    assert embedding_links.audited_recall(spark.createDataFrame([(i, 0, v.tobytes(), i) for i, v in enumerate(x)], schema), 0.93) == 0
    x[:900] = x[0]
    x[901:1000:2] = x[900:1000:2]
    placed = spark.createDataFrame([(i, 0, v.tobytes(), 0 if i < 900 else i) for i, v in enumerate(x)], schema)
    assert embedding_links.audited_recall(placed, 0.93) < 0.5
