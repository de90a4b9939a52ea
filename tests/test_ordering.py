from ferry.operators.ordering import number_rows, totals_up_to_markers


def test_totals_up_to_markers_match_brute_force(spark):
    points = [("hot" if i % 4 else "cold", i * 3, f"v{i}") for i in range(1, 900)]
    markers = [("hot", 0, "a"), ("hot", 300, "b"), ("hot", 301, "c"), ("hot", 99999, "d"), ("cold", 12, "e"),
               ("none", 5, "f"), ("hot", 300, "g")]
    p = spark.createDataFrame(points, "g string, pos long, value string")
    m = spark.createDataFrame(markers, "g string, pos long, _id string")
    got = {r._id: (r.count_le, None if r.last_le is None else (r.last_le.pos, r.last_le.value))
           for r in totals_up_to_markers(p, m, "g", "pos", "value", partitions=5).collect()}
    for g, pos, mid in markers:
        below = [(q, v) for gg, q, v in points if gg == g and q <= pos]
        assert got[mid] == (len(below), max(below) if below else None)


def test_number_rows_is_gap_free_in_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "a long, b long").repartition(6)
    rows = number_rows(df, ["a", "b"], start=2).collect()
    assert sorted(r.seq for r in rows) == list(range(2, 502))
    assert [(r.a, r.b) for r in sorted(rows, key=lambda r: r.seq)] == sorted((r.a, r.b) for r in rows)
