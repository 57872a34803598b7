"""The training-data operators against brute force on small tables with odd rows.

Texts are made up for the tests; the insults stand for toxic words in labelled data.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paysight.llm.components import components
from paysight.llm.decontamination import contaminated_documents
from paysight.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from paysight.llm.mixing import mix, mix_plan
from paysight.llm.quality import quality_scores
from paysight.llm.repeated_passages import remove_repeated_passages
from paysight.llm.similar_documents import similar_documents
from paysight.llm.token_counts import token_counts
from paysight.llm.token_files import Codes, pack, read_token_files, write_token_files
from paysight.llm.toxicity import toxicity_scores
from paysight.llm.words import sliced

# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, id long, body string, size string, label int, digest string"


def words(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice("ka lo mi ne ru ta vo zu".split()) + pick.choice("da ke li mo nu".split()) for _ in range(n))


def texts():
    base = words(120, 1)
    near = base.split()
    near[60] = "changed"
    return [
        None, "", "  \n", "one", "one", "Three little words", "three  little\twords", base, base, " ".join(near),
        words(50, 2) + "\n" + base[:400] + " end", "x y " * 60, words(3000, 3), "a  b <s> ▁ é ́ 日本", words(40, 4),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 14 else None, t, [None, "a", "b"][i % 3], 1, "b", "s", 1, "d") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[7]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_exact_duplicates_match_sql(docs, empty):
    import duckdb

    found = exact_duplicates(docs).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [(r.doc_id, r.text) for r in docs.collect()])
    assert Counter(map(tuple, found)) == Counter(con.sql(EXACT_DUPLICATES_SQL).fetchall())
    assert exact_duplicates(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    plan = mix_plan(docs).collect()
    size = Counter()
    for r in docs.collect():
        size[r.source] += len((r.text or "").encode().split())
    weight, left, targets = {"a": 3, "b": 1, None: 2}, 1.5 * sum(size.values()), {}
    while True:  # reshare what exceeds twice a source's size
        open_ = [s for s in size if s not in targets]
        full = [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * size[s]]
        if not full:
            targets |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
            break
        targets |= {s: 2.0 * size[s] for s in full}
        left -= sum(targets[s] for s in full)
    assert sorted({round(r.target, 6) for r in plan}) == sorted({round(t, 6) for t in targets.values()})
    assert abs(sum(r.taken for r in plan) - sum(targets.values())) <= 3
    assert all(r.taken <= 2 * r.size for r in plan)
    target, taken = {}, Counter()
    for r in plan:
        target[r.source_size, r.target] = r.target
        taken[r.source_size, r.target] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert Counter(map(tuple, mix_plan(docs.repartition(7)).collect())) == Counter(map(tuple, plan))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in plan)
    assert mix_plan(empty).count() == 0 and mix(empty).count() == 0


def test_token_counts_match_the_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((i, len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 100) for i, t in pairs(docs))
    assert Counter(map(tuple, token_counts(docs, path, limit=100).collect())) == expected
    assert token_counts(empty, path).count() == 0


def test_codes_give_any_id():
    ids = (2.0 ** np.random.default_rng(0).uniform(0, 32, 5000)).astype(np.uint32)
    codes = Codes(pack(ids))
    assert [codes[i] for i in range(0, 5000, 37)] == ids[::37].tolist()
    assert (codes.read(511, 4097) == ids[511:4097]).all() and not len(Codes(pack(ids[:0])).read(0, 0))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, docs, empty, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, at, expected = Tokenizer.from_file(path), 0, []
    for i, t in sorted(pairs(docs), key=lambda p: (p[0] is not None, p[0] or 0, p[1])):
        ids = np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    write_token_files(docs, f"{tmp_path}/ids", path, 2)
    assert Counter(map(tuple, read_token_files(spark, f"{tmp_path}/ids").collect())) == Counter(expected)
    write_token_files(empty, f"{tmp_path}/none", path, 2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_special_strings_in_any_case(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["plain words", "a <|ENDOFTEXT|> b", "x<|endoftext|>Y z", "<|EndOfText|>", "ends here", "<|startoftext|> a  b", ""]
    write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), f"{tmp_path}/ids", path, 2)
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    ids = [np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4") for t in texts]
    assert found == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_repeated_passages(docs, empty):
    window, all_words = 6, [(i, t.encode().split()) for i, t in pairs(docs)]
    seen = Counter(tuple(w[a : a + window]) for _, w in all_words for a in range(len(w) - window + 1))
    expected = Counter()
    for i, w in all_words:
        gone = set()
        for a in range(len(w) - window + 1):
            if seen[tuple(w[a : a + window])] > 1:
                gone.update(range(a, a + window))
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    found = remove_repeated_passages(docs, window).drop("kept").collect()
    assert Counter(map(tuple, found)) == expected
    assert remove_repeated_passages(empty).count() == 0


def test_similar_documents(docs, empty):
    sets = []
    for i, t in pairs(docs):
        w = t.encode().lower().split()
        sets.append((i, {tuple(w[a : a + 5]) for a in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()))
    label = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    expected = Counter((i, len(s), label[i]) for i, s in sets)
    assert Counter(map(tuple, similar_documents(docs).collect())) == expected
    assert similar_documents(empty).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90)], "a long, b long")
    labels = {r.node: r.label for r in components(links).collect()}
    assert labels == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_benchmark_items_are_found(spark, docs, empty):
    item = "zebra quantum " + words(30, 9) + " purple elephant"
    changed = item.split()
    changed[10] = "other"
    rows = [(100, words(90, 10) + " " + item.upper() + ", " + words(70, 11)), (101, " ".join(changed)), (102, words(300, 12))]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    found = contaminated_documents(corpus, items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(100, 5), (101, 5)]
    assert contaminated_documents(empty, items).count() == 0
    assert contaminated_documents(corpus, items.where("item_id > 5")).count() == 0


def test_classifiers_on_held_out_documents(spark, empty):
    rows, insults = [], ["idiot", "moron", "scum"]
    for i in range(300):
        text = words(60, 1000 + i).split()
        bad, toxic = i % 4 == 0, i % 3 == 0
        if toxic:
            text[i % 50 : i % 50] = [insults[i % 9 // 3]]
        rows.append((i, " ".join(w.upper() + "!!" for w in text) if bad else " ".join(text), int(not bad), int(toxic)))
    table = spark.createDataFrame([*rows, (None, None, None, None), (999, None, None, 1)], "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    for score, column in ((quality_scores, "quality"), (toxicity_scores, "toxic")):
        found = score(docs, labels, held_out="doc_id % 5 = 0").join(labels, "doc_id").where("held_out and doc_id < 300").collect()
        assert len(found) == 60 and sum(r.predicted == r[column] for r in found) >= 57
        alone = score(docs, labels.limit(0)).collect()
        assert len(alone) == 302 and all(0 <= r.score <= 1 for r in alone)
        assert score(empty, labels).count() == 0


def test_rare_insults_are_learned_beside_common_ones(spark):
    # Texts, languages and insults are made up for the test: "gronk" is common, "vitzpaf" rare.
    rows = []
    for i in range(1600):
        text = words(40, 2000 + i).split()
        insult = "vitzpaf" if i % 100 == 1 else "gronk" if i % 4 == 0 else None
        text[5:5] = [str(i), insult] if insult else [str(i)]
        rows.append((i, " ".join(text), int(insult is not None), insult))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, insult string")
    found = toxicity_scores(table, table.select("doc_id", "toxic"), held_out="doc_id % 400 >= 300").where("held_out")
    right = Counter((r.insult, r.predicted == r.toxic) for r in found.join(table, "doc_id").collect())
    assert right["vitzpaf", True] == 4 and not right["vitzpaf", False]
    assert right["gronk", True] == 100 and right[None, False] <= 3


def test_slices_hold_every_row_in_order():
    texts = ["ab", "", "x" * 50, "é", "cde", "", "f" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["body"])
    parts = [part.column("body").to_pylist() for part in sliced(batch, "body", most=10)]
    assert parts == [["ab", ""], ["x" * 50], ["é", "cde", ""], ["f" * 9]]
    assert not list(sliced(batch.slice(0, 0), "body"))
