"""The text operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barkeep.llm import jobs, repeats
from barkeep.llm.components import components
from barkeep.llm.contamination import Phrases, benchmark_overlap
from barkeep.llm.exact_copies import drop_exact_copies, exact_copies
from barkeep.llm.language import detect_language, fit_languages
from barkeep.llm.mixing import mix_sources, repeat_by_mix
from barkeep.llm.near_copies import near_copies
from barkeep.llm.page_text import main_text
from barkeep.llm.preferences import format_preferences
from barkeep.llm.repeats import long_repeats
from barkeep.llm.suffixes import FmIndex, suffix_ranks
from barkeep.llm.token_counts import count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)


@pytest.fixture(scope="module")
def texts():
    """Random words with exact copies, near copies, shared passages, odd characters and empty texts."""
    draw = random.Random(3)
    words = ["the", "of", "La", "eux", "don't", "Über", "12", "日本", "x."] + ["".join(draw.choices("abcdefg", k=4)) for _ in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(1, 400))) for _ in range(40)]
    near = []
    for text in base[:20]:
        changed = text.split()
        changed[draw.randrange(len(changed))] = "changed"
        near.append(" ".join(changed))
    passage = " ".join(draw.choices(words, k=120))
    shared = [f"{draw.choice(words)} {passage} {draw.choice(words)}" for _ in range(5)]
    rows = base + near + base[:10] + [t.upper().replace(" ", "\n") for t in base[10:15]] + shared
    return rows + [None, "", "  \t", ".", "a", "<|endoftext|> a", "z" * 3000, " ".join(["very", "long"] * 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with other columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "en", i, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, id long, row string, size long")


def words_of(text):
    return (text or "").encode().lower().split()


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    for digest in ({}, {"digest": lambda text: F.lit("same")}):  # a useless digest leaves the decision to the texts
        found = exact_copies(docs, **digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    for repeated in (docs, docs.union(docs)):
        kept = drop_exact_copies(repeated)
        assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_copies(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        w = words_of(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    for block in (2048, 4):
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, block=block).collect()}
        assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_copy_stage_takes_four_fifths(spark):
    words = [f"w{i}" for i in range(54)]
    close = [*words[:27], "other", *words[28:]]  # 45 of 55 shingles shared
    far = [*words[:13], "other", *words[14:40], "other", *words[41:]]  # 40 of 60
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, close, far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()} == {0, 2}


@pytest.mark.parametrize("task_links", [500_000, 50])
def test_components(spark, task_links):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(400 + i, 401 + i) for i in range(60)]
    root = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    found = components(spark.createDataFrame(links, "a long, b long"), task_links)
    assert {r.node: r.component for r in found.collect()} == {n: r for n, r in root.items() if n != r}


def test_long_repeats(docs, texts):
    data = {i: (text or "").encode() for i, text in enumerate(texts)}
    times = Counter(text[k : k + 400] for text in data.values() for k in range(len(text) - 399))
    for row in long_repeats(docs).collect():
        text = data[row.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if times[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        assert row.n_bytes == len(text)
        assert bytes(row.kept) == bytes(b for b, out in zip(text, gone, strict=True) if not out)
        assert [(s.start, s.end) for s in row.removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_common_passage_in_many_surroundings(spark, monkeypatch):
    draw = random.Random(5)

    def letters(n):
        return "".join(draw.choices("abcdefgh", k=n))

    def compare(length, make=repeats._compare):
        def checked(table):
            assert table.num_rows <= 100
            return make(length)(table)

        return checked

    monkeypatch.setattr(repeats, "ANCHOR_PIECES", 20)
    monkeypatch.setattr(repeats, "GROUP_PIECES", 20)
    monkeypatch.setattr(repeats, "_compare", compare)
    short, long = letters(250), letters(390)
    rows = [letters(500) + (short, long)[i % 2] + letters(500) for i in range(400)]
    rows += [letters(50) + rows[k][300:1000] + letters(50) for k in (0, 1)]
    found = {r.doc_id: [(s.start, s.end) for s in r.removed] for r in long_repeats(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    times = Counter(text[k : k + 400] for text in rows for k in range(len(text) - 399))
    for i, text in enumerate(rows):
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if times[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        assert found[i] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_benchmark_overlap(spark, docs, texts):
    long_text = texts[0]
    items = [(1, texts[1]), (2, long_text), (10, "the of"), (3, None), (4, ""), (5, "never seen words"), (6, "LA")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())

    phrases = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            phrases[tuple(w[k : k + 13])].add(str(item))
    for items_per_pass in (100, 2):
        for row in benchmark_overlap(docs, benchmark, items_per_pass=items_per_pass).collect():
            w, hit, found = split(texts[row.row.doc_id]), set(), set()
            for phrase, holders in phrases.items():
                for k in range(len(w) - len(phrase) + 1):
                    if tuple(w[k : k + len(phrase)]) == phrase:
                        hit |= set(range(k, k + len(phrase)))
                        found |= holders
            assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
            assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(w))


def test_items_come_as_sorted_text(spark):
    passages = [" ".join(f"{name}{i}" for i in range(13)) for name in "ab"]
    benchmark = spark.createDataFrame([(2, passages[0]), (10, passages[1]), (10, passages[1] + " more")], "item_id long, text string")
    docs = spark.createDataFrame([(1, " and ".join(passages))], "doc_id long, text string")
    for items_per_pass in (100, 1):
        assert benchmark_overlap(docs, benchmark, items_per_pass=items_per_pass).first()["items"] == ["10", "2"]


def test_long_benchmark_items_are_collected_in_parts(spark, monkeypatch):
    sizes = []

    def of(item_ids, texts, length, make=Phrases.of):
        sizes.append(sum(map(len, texts.to_pylist())))
        return make(item_ids, texts, length)

    monkeypatch.setattr(Phrases, "of", of)
    items = [(i, " ".join(f"w{i}x{k}" for k in range(300))) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_overlap(benchmark.withColumnRenamed("item_id", "doc_id"), benchmark, bytes_per_pass=20_000).collect()
    assert {(r.row.doc_id, r.n_hit, *r["items"]) for r in rows} == {(i, 300, str(i)) for i in range(40)}
    assert max(sizes) < sum(sizes) / 2


def test_suffixes_and_index():
    draw = np.random.default_rng(0)
    for _ in range(100):
        text = draw.integers(1, 5, int(draw.integers(0, 60)))
        assert np.argsort(suffix_ranks(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        phrases, lengths = draw.integers(1, 7, (20, 4)), draw.integers(0, 5, 20)
        found = sorted(zip(*map(np.ndarray.tolist, FmIndex(text, every=int(draw.integers(1, 6))).find(phrases, lengths)), strict=True))
        assert found == [(p, i) for p, n in enumerate(lengths) if n for i in range(len(text) - n + 1) if (text[i : i + n] == phrases[p, :n]).all()]


def test_token_counts(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row in count_tokens(docs, TOKENIZER).collect():
        text = texts[row.row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_languages_on_held_out_documents(spark, data_dir):
    docs = jobs.table(spark, str(data_dir / "sf0.01"), "documents")
    learn = jobs.fold(4) != 2
    found = detect_language(docs.where(~learn), fit_languages(docs, learn), ("lang", "text")).collect()
    judged = [r for r in found if r.row.text and r.row.lang]
    assert sum(r.language == r.row.lang for r in judged) >= 0.98 * len(judged)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 .,")], "doc_id long, text string")
    assert {(r.language, r.score, r.rejected) for r in detect_language(odd, fit_languages(docs, learn)).collect()} == {("und", 0.0, True)}


def test_mix(docs, spark):
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))
    assert all(r.taken == r.copies * r.size <= 3 * r.size for r in rows)
    sizes = {r.source_size: r.target for r in rows}
    assert math.isclose(sum(sizes.values()), sum(r.size for r in rows)) and all(target <= 3 * size + 1e-6 for size, target in sizes.items())
    repeated = repeat_by_mix(docs, mix_sources(docs))
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)
    # Many documents: every source comes near its target. The small one is held at three times its size.
    many = spark.range(20_000).selectExpr("id doc_id", "repeat('w ', int(id % 97)) text", "case when id % 100 = 0 then 'a' when id % 3 = 0 then 'b' end source")
    for r in mix_sources(many).groupBy("source_size").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken / r.target - 1) < 0.02


LONG = ("Some text. " * 20).strip()


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "other",
    [
        "<article class='comment'><p>First!</p></article>",
        "<div id='comments'><article><p>First!</p></article></div>",
        "<div class='related'><article><h2>Story</h2><p>More of it.</p></article></div>",
        "<aside><article><p>More of it.</p></article></aside>",
        "<section class='comments'><div><article><p>First!</p></article></div><p>Second!</p></section>",
    ],
)
def test_page_text_without_comments_and_related_stories(tag, other):
    body = f"<{tag}><h1><a href='/'>Title</a></h1><p title=it's>{LONG}</p><p>End.</p></{tag}>"
    for page in (body + other, other + body, body.replace("<p>End", other + "<p>End")):
        assert main_text(page) == f"Title\n{LONG}\nEnd."


def test_unclosed_elements_do_not_hide_the_article():
    for start in ("<nav><a href='/'>Home</a>", "<div class='menu'><a href='/'>Home</a>", "<aside>"):
        assert main_text(f"{start}<article><p>{LONG}</p></article><nav>Menu</nav>") == LONG


def test_page_text():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now, a long and tempting offer that you must not miss today.</div>
    <article><h1>Head &amp; line</h1><p>Some   <b>bold</b> text that goes on for a while, as articles do, and then a bit more.</p><p>Short.</p>
    <div class="comments"><p>First!</p></div></article><aside>Related</aside><form>Search</form><footer>&copy; me</footer></body></html>"""
    expected = "Head & line\nSome bold text that goes on for a while, as articles do, and then a bit more.\nShort."
    assert main_text(page) == expected
    assert main_text(page.replace("article>", "div>")) == expected
    assert main_text("") == "" and main_text("<p>") == "" and main_text("<nav>Menu</nav>") == ""


def test_article_keeps_its_links():
    items = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(4))
    page = f"<p>Outside</p><article><h1><a href='/'>Title</a></h1><p>{'Some text. ' * 20}</p><ul>{items}</ul><p>End.</p><p><a href='/more'>More</a></p></article>"
    assert main_text(page).split("\n") == ["Title", ("Some text. " * 20).strip(), *(f"Item {i}" for i in range(4)), "End.", "More"]


def test_labels_that_do_not_mean_the_element():
    text = ("Some text. " * 20).strip()
    for label in ("content has-sidebar", "sidebar-layout"):
        page = f"<div class='{label}'><p>{text}</p><div class='comments'><div>First!</div></div><p>{text}</p></div><div class='share'>Share this</div><p>{text}</p>"
        assert main_text(page) == f"{text}\n{text}\n{text}"
    assert main_text(f"<article><h2 id='share-prices'>Share prices</h2><p>{text}</p><div id='share'>Share</div></article>") == f"Share prices\n{text}"


def test_preferences(spark):
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "Tell <|end|> me")]
    sides = {True: [*talk, ("assistant", "Gladly")], False: [*talk, ("assistant", "No"), ("user", None)]}
    rows = [(1, side, i, role, text) for side, turns in sides.items() for i, (role, text) in enumerate(turns)]
    row = format_preferences(spark.createDataFrame([*rows, (None, None, None, None, None)], "pair_id long, chosen boolean, turn long, role string, text string")).where("pair_id = 1").first()
    assert row.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nTell < |end|> me<|end|>\n"
    assert [row.chosen[s.start : s.end] for s in row.chosen_learned] == ["Gladly<|end|>\n"]
    assert [row.rejected[s.start : s.end] for s in row.rejected_learned] == ["No<|end|>\n"]


def test_digest_of_nothing_removed(spark, data_dir):
    rows = jobs.repeated_passages(spark, str(data_dir / "odd")).where("n_bytes = 0").collect()
    assert rows and {r.kept_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}


def test_all_stages_on_odd_and_repeated_rows(spark, docs, texts, tmp_path):
    columns = ["doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")]
    docs.union(docs).select(*columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[0]), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in mixed]
    assert ids and len(ids) == len(set(ids))
    kept = ["".join((texts[i] or "").split()) for i in ids]
    assert len(kept) == len(set(kept)) and texts.index(None) not in ids and 0 not in ids
