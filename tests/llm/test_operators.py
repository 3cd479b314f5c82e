"""The corpus operators against plain versions, on small made-up tables with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridmeter.llm import (
    bpe,
    decontaminate,
    exact,
    html_text,
    jaccard,
    language,
    likelihood,
    pii,
    substrings,
    token_files,
)
from gridmeter.llm.staging import shared_folder, staged

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, key string, lang string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("aeioutnrs", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, null and odd texts, a repeated row and a null id."""
    base, shared = prose(1, 300), prose(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), "  ".join(base), " ".join(near), " ".join(prose(3, 80) + shared), " ".join(shared + prose(4, 90))]
    texts += [None, "", " \n\t ", "Don't  stop\n\n \x1c it's 日本語 \U0001f600 1234.", "x" * 5000, "ab " * 200]
    found = [(i, t, "k", "en") for i, t in enumerate(texts)]
    return [*found, found[0], (None, texts[0], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return staged(spark.createDataFrame(rows, SCHEMA), "test-docs")


@pytest.fixture(scope="module")
def empty(spark):
    return staged(spark.createDataFrame([], SCHEMA), "test-empty")


def test_bpe_gives_the_ids_of_the_reference_library(docs, empty):
    ranks = bpe.RelationalBpe(bpe.read_ranks(RANKS))._ranks
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode_decode(docs, RANKS).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded_ok and row.n_tokens == len(row.ids) // 4
    assert bpe.encode_decode(empty, RANKS).count() == 0


@pytest.mark.parametrize("word", ["x" * 3000, "日本語" * 300, "", "a" * 101])
def test_long_words_get_the_ids_of_the_reference_library(word):
    encoder = bpe.RelationalBpe(bpe.read_ranks(RANKS))
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=encoder._ranks, special_tokens={})
    letters = "".join(random.Random(len(word)).choices("abcdefghijklmnopqrstuvwxyzABCDEFGH", k=2000))
    for text in (word, letters + word, word + letters, letters + word + letters):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text)


def test_token_files_round_trip(spark, docs, rows):
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, TOKENIZER, path)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    named = [r.doc_id for r in found if r.doc_id is not None]
    assert named == sorted(named)


@pytest.mark.parametrize("size", [1, 255, 257, 70_000])
def test_packed_ids_unpack(size):
    ids = np.random.default_rng(size).integers(0, size, 3 * size + 1).astype(np.uint32)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_exact_duplicates(docs, empty, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    found = exact.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = exact.drop_exact_duplicates(docs)
    assert kept.count() == len(groups) and kept.columns == docs.columns
    assert exact.drop_exact_duplicates(empty).count() == 0


@pytest.mark.parametrize(("words", "similarity"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_near_duplicates_match_all_pairs(spark, empty, words, similarity):
    draw, texts = random.Random(words), []
    for group in range(12):
        base = prose(group, draw.choice([3, 12, 60, 400]))
        for edits in range(8):
            text = list(base)
            for _ in range(edits if len(text) > 12 else 0):
                text[draw.randrange(len(text))] = "new"
            texts.append(" ".join(text))
    texts += [None, "", "one", "One", "one two"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, words, similarity).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert jaccard.drop_near_duplicates(empty).count() == 0


def test_languages_on_held_out_texts(spark, sf001, docs, empty):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    model = language.fit_languages(table.where(~held))
    found = language.identify(table.where(held), model)
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert odd[5].lang_pred == odd[7].lang_pred == language.UNKNOWN and odd[5].score == 0
    assert language.identify(docs, language.fit_languages(empty)).where("lang_pred <> 'und'").count() == 0
    assert found.where("lang_near").count() > 0.99 * found.where("lang_pred <> 'und'").count()
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."
    italian = "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza."
    letters = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz  ", k=200))
    assert not any(model.predict(text)[2] for text in (finnish, italian, letters, "\u0301\u0300", "12", None))
    assert model.predict("\u0301\u0300")[0] == language.UNKNOWN
    assert model.predict("The inthe of.")[2] and model.predict("Ther and the")[0] == "en"


def test_a_language_that_consists_mostly_of_copies_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 20)
    texts = [("aa", "the same words again")] * 20_000 + [("aa", " ".join(prose(i, 30))) for i in range(40)]
    texts += [("bb", " ".join(prose(i, 30)).upper().translate(str.maketrans("AEIOU", "BCDFG"))) for i in range(100, 140)]
    model = language.fit_languages(spark.createDataFrame(texts, "lang string, text string"))
    assert model.languages == ["aa", "bb"] and (model.owner == 0).sum() == language.CENTROIDS
    assert model.predict(" ".join(prose(77, 30)))[0] == "aa"


def test_benchmark_passages_with_and_without_edits(spark, empty):
    draw = random.Random(5)
    items = {i: prose(100 + i, draw.randint(15, 60)) for i in range(100)}
    texts = []
    for i, words in items.items():
        edited = list(words)
        for _ in range(len(words) // 10 if i % 2 else 0):
            edited[draw.randrange(len(edited))] = "other"
        texts.append((i, " ".join(prose(500 + i, 70) + edited + prose(900 + i, 30))))
    texts += [(1000 + i, " ".join(prose(2000 + i, 200))) for i in range(50)] + [(None, None), (2000, "")]
    docs = staged(spark.createDataFrame(texts, "doc_id long, text string"), "test-docs")
    table = [(i, " ".join(w)) for i, w in items.items()] + [(None, "xyz"), (7000, None), (7001, "abc bcd")]
    table = spark.createDataFrame(table, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.item_passages(docs, table).collect()}
    assert all(a == b for a, b in found)
    assert all(found.get((i, i)) == 0 for i in items if i % 2 == 0)
    assert len(found) >= 0.95 * len(items)
    assert decontaminate.drop_contaminated(docs, table).count() == len(texts) - len(found)
    assert decontaminate.item_passages(docs, empty.withColumnRenamed("doc_id", "item_id")).count() == 0


def fewest_edits(item: list[str], text: list[str]) -> int:
    """Edits between the item and the passage of the text nearest to it, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item):
        old, row = row, [i + 1]
        for j, other in enumerate(text):
            row.append(min(row[j] + 1, old[j + 1] + 1, old[j] + (word != other)))
    return min(row)


def test_passages_with_up_to_a_fifth_of_their_words_edited_match_brute_force():
    draw, items, texts = random.Random(8), [], []
    hashes = decontaminate.WordHashes()
    for i in range(60):
        words = [w + "x" for w in prose(i, draw.randint(3, 60))]
        items.append(list(words))
        for _ in range(len(words) // draw.choice([4, 5, 5, 5])):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = draw.choice([[], ["other"]])
        texts.append(prose(1000 + i, 20) + words + prose(2000 + i, 20))

    def hashed(words: list[str]) -> np.ndarray:
        return hashes.of([w.encode() for w in words])

    index = decontaminate.ItemIndex([(i, hashed(words)) for i, words in enumerate(items)])
    found = {(text, item): edits for text, item, _, edits in index.found([hashed(t) for t in texts])}
    least = {(t, i): fewest_edits(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: edits for pair, edits in least.items() if edits <= len(items[pair[1]]) // 5}
    assert found.items() <= expected.items() and len(expected) > 45
    assert len(found) >= 0.95 * len(expected)


def test_short_items_and_items_that_share_an_id_are_found(spark):
    items = [(1, "two words"), (1, "a wholly different text of seven words"), (None, "nobody gave this one a number"), (2, " "), (3, "the")]
    items = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    texts = ["so TWO  words", "a wholly different text of seven words", "x nobody gave this one any number", "two other words", "the the the", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, decontaminate.item_passages(docs, items).collect()))
    assert found == [(0, 1, 1, 0), (1, 1, 0, 0), (2, None, 1, 1), (4, 3, 0, 0)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {3, 5}


def test_repeated_passages(docs, empty, rows):
    window, seen = 35, Counter()
    cut = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    for _, w in cut:
        seen.update(tuple(w[i : i + window]) for i in range(len(w) - window + 1))
    expected = Counter()
    for doc_id, w in cut:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        expected[doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    assert Counter(map(tuple, substrings.remove_repeated_passages(docs, window).collect())) == expected
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/a>Menu</a></nav>
    <div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>First   <b>bold</b> text that goes on for a while.<p>Second
    text &copy; here.<div class="comments"><p>Nice one!</div></article><footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst bold text that goes on for a while.\nSecond text © here."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav><a>x</a></nav>") == ""


ARTICLE = "".join(f"<p>Paragraph {i} of a long report goes on and on, with many plain words and hardly a tag in it.</p>" for i in range(6))


def test_main_text_of_pages_without_article_elements():
    page = f"""<body><div>We changed our terms.</div><div><h1>Report</h1><div>{ARTICLE}</div></div>
    <div>Cheap shoes, <b>today only</b></div><div>Copyright Example Ltd.</div></body>"""
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "Report" and len(lines) == 7 and all(x.startswith("Paragraph") for x in lines[1:])
    halves = f"<body><div><div>{ARTICLE}</div><div>{ARTICLE}</div></div><div>Imprint</div></body>"
    assert html_text.main_text(halves).count("Paragraph") == 12 and "Imprint" not in html_text.main_text(halves)


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div id="no-sidebar"', 'form action="/"'])
@pytest.mark.parametrize("inner", ["div", "article"])
def test_main_text_within_wrappers_named_like_furniture(wrapper, inner):
    page = f"""<body><{wrapper}><{inner}>{ARTICLE}</{inner}><div class="sidebar"><p>Other reports</p></div></{wrapper.split()[0]}>
    <form><p>Search here</p></form></body>"""
    lines = html_text.main_text(page).split("\n")
    assert len(lines) == 6 and all(x.startswith("Paragraph") for x in lines)


def test_personal_data(spark, empty):
    texts = [
        "mail a.b@c.example.org, or 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "\U0001f600 call +1 (555) 010-0199 now",
        None,
        "",
        "1." * 2000 + "a" * 3000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.base for r in pii.personal_data(docs.limit(4)).select("doc_id", pii.as_text(F.col("base")).alias("base")).collect()}
    assert found == {0: "email:5:22,ip:27:37,card:59:78", 1: "phone:7:24", 2: "", 3: ""}
    assert pii.personal_data(docs).count() == 5 and pii.personal_data(empty).count() == 0


def test_main_text_of_pages_with_many_tags_left_open():
    page = "<b>" * 40_000 + "<p>plain words " * 40_000 + "</i>" * 40_000 + "<li>one<li>two"
    lines = html_text.main_text(page).split("\n")
    assert lines == ["plain words"] * 40_000 + ["one", "two"]


def test_many_matches_in_one_text_keep_their_places(spark):
    # All numbers are made up for the test.
    text = " ".join(f"é +49 30 {i:07d}" for i in range(3000))
    docs = spark.createDataFrame([(text[:n],) for n in (0, 20, 64 * 16, 128 * 16 - 1, len(text))], "text string")
    pattern = pii.PATTERNS["phone"]
    for row in docs.select("text", pii.located(F.col("text"), pattern, pii.HINTS["phone"]).alias("m")).collect():
        expected = [(m.start(), m.end(), m.group()) for m in re.finditer(pattern, row.text)]
        assert [(m.start, m.end, m.found) for m in row.m] == expected


def test_personal_data_that_the_base_patterns_miss_is_added(spark):
    # All numbers are made up for the test.
    draw, texts = random.Random(4), []
    for i in range(400):
        a, b = draw.randint(100, 999), draw.randint(1000, 9999)
        texts.append(f"please call +49 {a} {a}-{b} today" if i % 2 else f"the part {a}{b}{a}{b}{a}{b}{b} is sold out")
    texts += ["please call 030 555-0100 99 today", "the part 5550100123 is sold out"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.personal_data(docs).select("doc_id", F.size("base").alias("n"), pii.as_text(F.col("spans")).alias("spans")).collect()}
    assert found[400].n == 0 and found[400].spans == "phone:12:27"
    assert found[401].spans == "" and all(found[i].spans == "" for i in range(0, 400, 2))


def test_likelihood_prefers_texts_in_order(spark, docs, empty):
    draw, texts = random.Random(1), []
    for i in range(300):
        texts.append((i, " ".join(w for _ in range(60) for w in draw.choice([("a", "b", "c"), ("d", "e", "f"), ("g", "h")]))))
    mixed = [(1000 + i, " ".join(draw.sample(t.split(), len(t.split())))) for i, t in texts[:20]]
    found = likelihood.score_documents(spark.createDataFrame(texts + mixed, "doc_id long, text string")).collect()
    score = {r.doc_id: r.mean_log_likelihood for r in found}
    assert sum(score[i] > score[1000 + i] for i in range(20)) >= 18
    odd = {r.doc_id: r for r in likelihood.score_documents(docs).collect()}
    assert odd[6].log_likelihood == 0 and odd[6].mean_log_likelihood is None
    assert likelihood.score_documents(empty).count() == 0


def test_likelihood_counts_every_word_and_masks_every_position(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "KNOWN", 4)
    texts = [(i, f"the word number{i} stands here") for i in range(60_000)] + [(60_000 + i, "the word twice stands here") for i in range(2)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    counts = {r.word: r.n for r in likelihood.word_counts(docs.select("text")).collect()}
    assert len(counts) == 60_005 and Counter(counts.values()) == {60_002: 4, 2: 1, 1: 60_000}
    found = {r.doc_id: r.log_likelihood for r in likelihood.score_documents(docs).where("doc_id > 59000").collect()}
    assert found[60_000] - found[59_999] == pytest.approx(np.log(2), abs=1e-3)
    places = [np.arange(n, dtype="<i4").tobytes() for n in (0, 1, 7, 30)]
    rounds = [likelihood.masked(places, 30, turn, likelihood.ROUNDS)[1] for turn in range(likelihood.ROUNDS)]
    assert sorted(np.concatenate(rounds)) == sorted(likelihood.masked(places, 30)[1]) and sum(map(len, rounds)) == 38


def test_likelihood_tells_words_of_equal_frequency_by_their_neighbours(spark):
    draw = random.Random(3)
    pairs = [(f"left{i}", f"right{i}") for i in range(20)]
    texts = [(i, " ".join(w for _ in range(40) for w in draw.choice(pairs))) for i in range(1500)]
    swapped = [(9000 + i, " ".join(f"left{i} right{(i + 1) % 20}" for _ in range(20))) for i in range(20)]
    right = [(8000 + i, " ".join(f"left{i} right{i}" for _ in range(20))) for i in range(20)]
    docs = spark.createDataFrame(texts + swapped + right, "doc_id long, text string")
    score = {r.doc_id: r.log_likelihood for r in likelihood.score_documents(docs).collect()}
    assert all(score[8000 + i] > score[9000 + i] + 10 for i in range(20))


def test_pipeline(spark, sf0001):
    done = corpus_pipeline.run(spark, sf0001)
    start = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert 0.5 * start < done.count() < start and done.where("NOT decoded_ok").count() == 0
