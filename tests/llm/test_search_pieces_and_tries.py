import hashlib
import math
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from auditlake.llm.conversation_trie import EMPTY, prefix_nodes, turn_lists, with_shared_openings
from auditlake.llm.lexical_search import top_documents
from auditlake.llm.queries import benchmark_documents, conversation_prefixes, document_pieces
from auditlake.llm.radix_tree import Direct, Indexed, RadixTree, Sorted
from auditlake.llm.sentence_pieces import PieceEncoder, encoded, portions


def scored_by_hand(docs, items, k):
    """Every item's best documents from the scores of all pairs."""
    def terms(text):
        return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    held = [(d, t) for d, text in docs if (t := terms(text))]
    n, total = len(held), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        scores = []
        for d, own in held:
            m, score = 50 + 50 * len(own) * n // total, 0
            for term in set(terms(text)):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in t for _, t in held) + 1)))
                tf = own.count(term)
                score += w * (10**9 * tf // (1000 * tf + 20 * m))
            if score:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 1000])
def test_best_documents_are_those_of_all_pairs(spark, block):
    rng = random.Random(1)
    words = ["The", "a", "Été", "x1", "lake", "Risk", "audit", "日本", *(f"w{i}" for i in range(40))]
    docs = [(i, rng.choice([" ", ", ", "-"]).join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 60)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "lake " * 30_000), (904, "lake risk"), (905, "lake risk"), (906, "LAKE_risk")]
    items = [(1, "lake RISK"), (2, "the a x1 w3 w5 w39"), (3, None), (4, "..."), (5, "unheard"), (6, "w20"), (7, "日本 été Été lake lake")]
    tables = [spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3),
              spark.createDataFrame(items, "item_id long, text string")]
    got = sorted(tuple(r) for r in top_documents(*tables, k=9, block_documents=block).collect())
    assert got == scored_by_hand(docs, items, 9)
    if block > 7:
        assert sorted(tuple(r) for r in top_documents(*tables, k=9, queries_at_once=2).collect()) == got
        assert top_documents(tables[0].limit(0), tables[1]).count() == 0 and top_documents(tables[0], tables[1].limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_library(spark, data_dir, model):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").collect()]
    texts += ["", " ", "  ", " a  b ", "▁", "a▁b", "▁ ▁", "<s>x</s>", "a\x00b\n\n\tc", "日本語テスト", "🙂👍🏽", "x" * 5000, "aba" * 700, "don't 12½ €5", "<0x41>"]
    library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    expected = library.encode(texts)
    found = [x for part in portions(texts, 50_000) for x in encoder(part)]
    assert [(ids.tolist(), text) for ids, text, _ in found] == [(ids, library.decode(ids)) for ids in expected]
    assert not any(corrected for _, _, corrected in found)
    rows = spark.createDataFrame([*enumerate(texts[-15:]), (99, None)], "n int, text string").select("n", encoded("text", model).alias("e"))
    got = {r.n: r.e for r in rows.collect()}
    assert got[99].ids == [] and got[99].decoded == ""
    assert all(got[i].ids == x and got[i].decoded == library.decode(x) for i, x in enumerate(expected[-15:]))


def test_words_encoded_together_equal_those_encoded_alone(model):
    rng, encoder = random.Random(3), PieceEncoder(model)
    words = ["▁" + "".join(rng.choices("aehinorst.é日😀▁\n", k=rng.randrange(40))) for _ in range(3000)]
    together = [np.frombuffer(ids, np.int32).tolist() for ids in encoder.merged_together(words)]
    assert together == [encoder.merged(w) for w in words]
    assert encoder.merged_together([]) == []


def test_nodes_grow_and_split():
    tree = RadixTree()
    keys = [bytes([a, b, 7, b]) for a in (1, 2) for b in range(256)] + [bytes([1]), bytes([1, 3, 7])]
    sizes = []
    for i, key in enumerate(keys):
        tree.insert(key, i)
        if i < 256:
            # All keys so far share their first byte.
            below = tree.root.children.get(1)
            sizes.append(type(below.children))
    assert sizes[3] is Sorted and sizes[20] is Indexed and sizes[60] is Direct and sizes[255] is Direct
    seen, pending = {}, [(tree.root, b"")]
    while pending:
        node, above = pending.pop()
        seen.update({v: above + node.path for v in node.values})
        pending += [(child, above + node.path + bytes([b])) for b, child in node.children.items()]
    assert [seen[i] for i in range(len(keys))] == keys


def nodes_by_hand(conversations):
    """Nodes of a prefix tree from the sets of all prefixes. ``conversations``
    has (conv_id, turns) with turns as (role, text)."""
    members = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c, turns in conversations if tuple(turns) == node)
        children = {n[len(node)] for n in below if len(n) > len(node)}
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def chats(rng, n):
    """Made-up conversations over few distinct turns, so that many share openings."""
    return [(c, t, rng.choice("uu" "a"), rng.choice(["hi", "yes?", "né"])) for c in rng.sample(range(-5, 3 * n), n) for t in range(rng.randint(1, 9))]


@pytest.mark.parametrize("tree_rows", [3, 20, 50_000])
def test_prefix_nodes_are_those_of_all_prefixes(spark, tree_rows):
    rows = chats(random.Random(tree_rows), 120) + [(700 + i, t, "u", "same") for i in range(40) for t in range(6)]
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    lists = lists.unionByName(lists.limit(1).select(F.lit(2000).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns")))
    by_id = {}
    for c, _, role, text in rows:
        by_id.setdefault(c, []).append((role, text))
    got = [tuple(r) for r in prefix_nodes(lists, tree_rows).collect()]
    assert sorted(got, key=str) == nodes_by_hand([*by_id.items(), (2000, [])])
    assert prefix_nodes(lists.limit(0)).count() == 0


def test_openings_and_odd_turns(spark):
    rows = [(100, 0, "u", "A"), (100, 1, "a", "B"), (100, None, None, None), (203, 0, "u", "own")]
    rows += [(c, t, "u", f"{c}.{t}") for c in range(101, 130) for t in range(7)]
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    own = {r.conv_id: r.turns for r in lists.collect()}
    assert [t.chars for t in own[100]] == [0, 1, 1] and own[100][0].turn is None
    got = {r.conv_id: r.turns for r in with_shared_openings(lists).collect()}
    assert got.keys() == own.keys() and got[100] == own[100]
    for c in own:
        h = crc32(str(c).encode()) % 6
        assert got[c] == own.get(c - c % 100, [])[:h] + own[c][h:]


def test_jobs_over_a_folder_of_tables(spark, data_dir, model):
    folder = f"{data_dir}/sf0.001"
    best = benchmark_documents(spark, folder).toPandas()
    assert (best.groupby("item_id")["rank"].max() <= 50).all() and (best["score"] > 0).all()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    library = SentencePieceProcessor(model_proto=model)
    for r in document_pieces(spark, folder).collect():
        ids = library.encode(next(d.text for d in docs if d.doc_id == r.doc_id) or "")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    nodes = conversation_prefixes(spark, folder).toPandas()
    root = nodes[nodes["depth"] == 0]
    assert len(root) == 1 and root["n_convs"].item() == spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id").distinct().count()
    assert ((nodes["n_children"] == 0) <= (nodes["ends_sha256"] != EMPTY)).all()
