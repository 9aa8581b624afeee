"""The corpus operators against brute force, exact round trips and planted cases.

All texts, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from geoprice.llm import bpe, chat, components, html, line_rules, packing, passages, quality, simhash, toxicity, vectors

ODD_TEXTS = [None, "", " ", "\n\n", "word", "a b c", "é ñ 日本 😀", "x " * 3000, "a  b\n \n c", "same text here", "same text here"]


def vocabulary(name: str) -> bytes:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 2 else "host", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_words_are_encoded_as_whole_texts_are(name):
    model = bpe.Bpe(vocabulary(name))
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices("ab 's\n\t1é!", k=rng.randint(1, 40))) for _ in range(500)]
    ids = model.encode(texts)
    assert ids == model._ids(texts)
    assert [model.decode(i).decode() for i in ids] == texts


def test_ids_inside_a_character_share_its_index():
    model = bpe.Bpe(vocabulary("byte_bpe_50k.json"))
    starts = model.character_starts(model.encode(["a日 x"])[0])
    assert starts[0] == 0 and starts[-1] == 2 and (np.diff(starts) >= 0).all()


def test_every_id_is_packed_once(spark, odd_docs):
    words = vocabulary("byte_bpe_50k.json")
    pieces = packing.pack(odd_docs, words, capacity=64).collect()
    parts, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        parts[p.doc_id][p.start] = bytes(p.ids)
        sequences[p.sequence_id][p.offset] = p.length
    model = bpe.Bpe(words)
    for i, text in enumerate(ODD_TEXTS):
        assert b"".join(parts[i][k] for k in sorted(parts[i])) == model.encode([text])[0] + bytes(4)
    for sequence in sequences.values():
        at = 0
        for offset in sorted(sequence):
            assert offset == at
            at += sequence[offset]
        assert at <= 64 and at & (at - 1) == 0


def test_chats_are_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s> $1 \\", "<s", None]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    said = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:4])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].valid and not found[2].valid
    assert found[1].loss_chars == len(texts[1])


def test_repeated_words_and_shared_lines(spark, odd_docs):
    measured = {r.doc_id: r for r in line_rules.apply_line_rules(odd_docs).collect()}
    assert measured[7].n_repeat_words == measured[7].n_words == 3000 and measured[7].base_failed
    assert measured[0].n_words == 0 and not measured[0].kept
    own = lambda i: " ".join(f"w{chr(97 + j)}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for j in range(26))
    rows = [(i, "Accept all cookies\n" * 1 + own(i)) for i in range(30)] + [(99, "Accept all cookies!\n" * 12)]
    docs = spark.createDataFrame([(a, b, "h") for a, b in rows], "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in line_rules.apply_line_rules(docs).collect()}
    assert all(kept[i] for i in range(30)) and not kept[99]


def test_shared_lines_are_cut_from_the_text(spark):
    own = lambda i: " ".join(f"w{chr(97 + j)}{chr(97 + i)}" for j in range(25))
    rows = [(i, f"Accept all cookies\n\n{own(i)}\nACCEPT all cookies!", "h") for i in range(25)] + [(30, "Accept all cookies\nx", "other"), (31, None, "h")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    found = sorted((r.doc_id, r.text) for r in line_rules.apply_line_rules(docs).collect())
    assert found == sorted([(i, f"\n{own(i)}") for i in [0, *range(25)]] + [(30, rows[25][1]), (31, None)])


def test_long_notices_are_boilerplate_and_copied_prose_is_not(spark):
    some = lambda n, mark: " ".join(f"{mark}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(n))
    rows = [(i, f"{some(40, 'notice')}\n{some(8, chr(97 + i))}", "h") for i in range(25)]
    rows += [(100 + i, f"{some(40, 'prose')}\n{some(30, 'more')}", "h") for i in range(25)]
    found = line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id >= 100, r.boilerplate_words, r.kept) for r in found} == {(False, 40, False), (True, 0, True)}


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (4, 5), (9, 8), (7, 7), (9, 8)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8}


def test_close_fingerprints_are_found(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in range(6)}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "print long")).collect()
    every = [p[0] for p in signed]

    def groups(pairs):
        group = {x: {x} for x in every}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                group.update((x, group[a]) for x in list(group[b]))
        return {frozenset(g) for g in group.values()}

    assert groups(links) == groups((a, b) for a in every for b in every if ((a ^ b) % 2**64).bit_count() <= 4)


def test_odd_texts_have_groups(odd_docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert len(found) == len(ODD_TEXTS) and found[10] == found[9] and found[1] == found[0]


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 32))
    x = np.repeat(centres, 10, 0) + rng.normal(size=(300, 32)) * 0.15
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 32), (902, [None] * 32), (903, [float("nan")] * 32)]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(300)])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 904))


def test_passages_are_found_and_cut(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = [word() for _ in range(60)]
    near = [w if i % 15 else word() for i, w in enumerate(passage, 1)]
    rows = [(i, " ".join([word() for _ in range(40)] + (passage, near, [])[i % 3] + [word() for _ in range(40)])) for i in range(30)] + [(90, None), (91, "")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {i for i in range(1, 30) if i % 3 < 2}
    assert all(abs(r.start_word - 40) <= 4 and abs(r.end_word - 100) <= 4 for r in found)


def test_every_copy_of_a_passage_is_found(spark):
    rng = random.Random(8)
    some = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage = some(60)
    twice = some(40) + passage + some(50) + passage + some(40)
    quoted = some(40) + passage[:36] + some(50) + passage + some(40)
    rows = [(i, " ".join(words)) for i, words in enumerate([some(40) + passage + some(40), twice, quoted])]
    found = defaultdict(set)
    for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].update(range(r.start_word, r.end_word))
    assert set(found) == {1, 2}
    assert found[1] >= {*range(40, 100), *range(150, 210)} and len(found[1]) <= 130
    assert found[2] >= set(range(126, 186)) and len(found[2]) <= 110


def test_passages_of_common_phrases_are_found(spark):
    rng = random.Random(9)
    some = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage = some(60)
    # Each run of five words of the passage is also an earlier text.
    rows = [(i, " ".join(passage[i : i + 5])) for i in range(56)]
    rows += [(i, " ".join(some(40) + passage + some(40))) for i in (100, 101)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_ids) for r in found] == [(101, [100])]
    assert abs(found[0].start_word - 40) <= 1 and abs(found[0].end_word - 100) <= 1


def test_outer_elements_of_deep_pages_count():
    inner = " div" * 15 + " p"
    assert (html.path_vector("html body footer" + inner) != html.path_vector("html body article" + inner)).any()


def test_main_text_of_a_page():
    model = html.fit(["Some longer text of a paragraph, with words.", "Short one.", "Title"], steps=250)
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav><div class='ad'>Buy this now, it is good.</div>"
        "<article><h1>A &amp; B</h1><p>First<br>  line.<p>Second line of text.</article><footer>All rights reserved.</footer>"
    )
    assert model.extract([page, None, ""]) == ["A & B\nFirst line.\nSecond line of text.", "", ""]


@pytest.mark.parametrize("module, label, folds, held, least", [(quality, "quality", 3, 1, 0.95), (toxicity, "toxic", 4, 2, 0.93)])
def test_held_out_accuracy(spark, module, label, folds, held, least):
    from pyspark.sql import functions as F

    from geoprice.llm.samples import fold

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = module.train(docs, labels.where(fold("doc_id", folds) != held))
    tested = docs.join(labels.where(fold("doc_id", folds) == held), "doc_id").select(F.col(label), module.score(model, "text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r[0] == 1) for r in tested]) >= least


def test_quality_is_learned_from_whole_texts(spark):
    ends = ["$$$ 123 ### " * 40, "meadow river stone " * 40]
    rows = [(i, "quiet harbour morning " * 160 + ends[i % 2], i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    bad, good = quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), rows=400_000).scores([r[1] for r in rows[:2]])
    assert bad < 0.2 and good > 0.8


def test_toxicity_is_learned_from_whole_texts(spark):
    ends = ["zorgal vuxami plonk", "meadow river stone"]
    rows = [(i, "quiet harbour morning " * 1500 + ends[i % 2], 1 - i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    bad, good = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).scores([r[1] for r in rows[:2]])
    assert bad > 0.8 and good < 0.2


@pytest.mark.parametrize("module", [quality, toxicity])
def test_scores_of_odd_texts_and_without_labels(module):
    scores = module.fit([], np.zeros(0)).scores(ODD_TEXTS)
    assert len(scores) == len(ODD_TEXTS) and ((scores >= 0) & (scores <= 1)).all()
