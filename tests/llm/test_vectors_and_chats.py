import numpy as np
from pyspark.sql import functions as F

from auditlake.llm.bitsliced_search import BitSlicedIndex, top_scores
from auditlake.llm.chat_views import perspectives
from auditlake.llm.vector_links import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] + [1.0] * 23, 1), (903, [None] + [1.0] * 23, 1),
       (904, [float("inf")] * 24, 1), (905, [1.0] * 24, None), (906, [1.0] * 24, None)]


def vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    rows = [centres[i % 12] + rng.normal(size=24) * rng.choice([0.0, 0.05, 0.12]) for i in range(240)]
    return [(i, [float(np.float32(x)) for x in v], i % 3) for i, v in enumerate(rows)]


def test_vector_links_match_brute_force(spark):
    rows = vectors()
    got = {r.vec_id: r for r in vector_duplicates(spark.createDataFrame(rows + ODD, SCHEMA), tile_rows=16).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    low = np.arange(len(rows))
    for _ in rows:
        low = np.where(linked, low[None, :], len(rows)).min(axis=1)
    assert linked.sum() > 300
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, low[i], low[i] == i)
    assert all((got[r[0]].n_links, got[r[0]].component_id) == (0, r[0]) for r in ODD)
    assert vector_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_of_slices_are_inner_products():
    rng = np.random.default_rng(7)
    values = rng.integers(-40, 40, (150, 9))
    for query in (*rng.integers(-40, 40, (20, 9)), np.zeros(9, int)):
        index = BitSlicedIndex(values, 40)
        best, scores = index.top(query, 10, index.rows.copy())
        want = sorted(range(150), key=lambda i: (-(values[i] @ query), i))[:10]
        assert sorted(want) == best.tolist() and (scores == values[best] @ query).all()


def test_top_scores_match_brute_force(spark):
    rows = vectors()
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 0)]
    df = spark.createDataFrame(rows + [r for r in ODD if r[0] not in (901, 905, 906)], SCHEMA)
    got = top_scores(df, F.col("vec_id") % 20 == 0, k=7, block_rows=50, block_queries=5).collect()
    ids, q = np.array([r[0] for r in rows]), np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    want = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = q @ q[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        want += [(ids[i], n + 1, ids[j], scores[j]) for n, j in enumerate(best)]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert top_scores(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


# Made-up turns for the test.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|> all"), (1, 2, "bob", "Hello"), (1, 3, "cy", None),
         (1, 4, "ann", "Bye"), (1, 4, "ann", "Bye"), (2, 0, "system", "alone"), (3, None, None, "?"), (None, 0, "ann", "lost"),
         (None, 0, "bob", "lost too")]


def test_every_participant_becomes_the_assistant(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective): r for r in perspectives(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "cy"), (3, "unknown"), (None, "ann"), (None, "bob")}
    ann = got[1, "ann"]
    assert [(m.role, m.name) for m in ann.messages] == [
        ("system", None), ("assistant", None), ("user", "bob"), ("user", "cy"), ("assistant", None), ("assistant", None)]
    for r in got.values():
        said = [r.text[s.start:s.start + s.length] for s in r.learned]
        assert said == [m.content + "<|im_end|>" for m in r.messages if m.role == "assistant"]
        assert r.text.count("<|im_end|>") == len(r.messages)
    assert perspectives(df.limit(0)).count() == 0


def test_segments_are_cut_by_position(spark):
    # Made-up turns: numbers repeat or are missing, and one speaker is soon silent.
    rows = [(1, 0, "system", "Be kind."), (1, 0, "zoe", "Hi")] + [(1, i % 3 + 1 if i % 2 else 1, "ann", f"{i:02}") for i in range(18)]
    rows += [(2, None, "bob", f"{i}") for i in range(9)]
    got = {(r.conv_id, r.segment, r.perspective): r.messages for r in
           perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), segment_turns=5).collect()}
    assert set(got) == {(1, s, who) for s in range(4) for who in ("ann", "zoe")} | {(2, 0, "bob"), (2, 1, "bob")}
    assert all(m[0].content == "Be kind." and len(m) == 5 + (s > 0) for (c, s, _), m in got.items() if c == 1)
    said = [m.content for s in range(4) for m in got[1, s, "ann"][s > 0:]]
    assert sorted(said) == sorted(r[3] for r in rows if r[0] == 1)
