"""The corpus operators on small tables made up for these tests."""

import hashlib
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from biotope.llm import fingerprint, jaccard_join, language, line_cleaning, mixing, packing, pages, personal_data, running, secrets, suffix_tree
from biotope.llm.tokens import WORD, shingle_sets
from biotope.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, kind string"


def prose(seed, n, words=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" + "." * (i % 9 == 8) for i in range(n))


def table(spark, texts, sources=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or ""), -1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, blank, one-word, repeated, very long and non-Latin texts."""
    long = prose(1, 20_000, 5_000)
    texts = [None, "", " \t\n", "word", prose(2, 80), prose(2, 80), long, "é ß 漢字 \U0001f600 " * 9, "5" * 30_000, "a" * 200_000]
    return table(spark, texts, {0: None, 1: None, 4: "b"}).cache()


OPERATORS = {
    "secrets": secrets.scan_secrets,
    "fingerprints": lambda d: fingerprint.compare_versions(d.select("doc_id", "text", F.lit(None).cast("string").alias("other")), ["other"]),
    "languages": lambda d: language.identify_languages(d, F.col("doc_id") % 2 == 1),
    "lines": line_cleaning.line_quality,
    "duplicates": jaccard_join.similar_documents,
    "mixing": mixing.mixture_shares,
    "personal data": personal_data.scan_personal_data,
    "scores": lambda d: suffix_tree.score_documents(d, F.col("doc_id") % 2 == 1),
    "packing": packing.pack_documents,
    "pages": lambda d: pages.extract_pages(d.withColumnsRenamed({"doc_id": "page_id", "text": "html", "source": "url"})).withColumnRenamed("page_id", "doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_odd_document_has_a_result(spark, odd, name):
    got = [r.doc_id for r in OPERATORS[name](odd).collect()]
    assert sorted(set(got)) == list(range(10))
    if name != "packing":
        assert len(got) == 10
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "short one", "Short ONE", "short two"]
    for group in range(12):
        base = prose(100 + group, draw.choice([8, 15, 30, 60, 150, 300])).split()
        for _ in range(draw.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 20 + 2)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(9)}"
            texts.append(" ".join(copy))
    # A passage that many otherwise different texts share.
    texts += [prose(500 + i, 20 + 5 * i) + " " + prose(9, 16) for i in range(30)]
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(texts))]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = jaccard_join.similar_documents(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(texts) - 20


def test_secrets(spark):
    # All credentials in this test are made up.
    key = "AKIA" + "Q7" * 8
    texts = [f'token = "{"ab1" * 9}" and {key}', "password: abc, secret=hunter22", "the deadbeef cafe 12", "f" * 24] * 8
    tagger = secrets.learn_tagger(table(spark, texts))
    got = {r.doc_id: r for r in secrets.scan_secrets(table(spark, texts), tagger).collect()}
    assert [got[0].n_assign, got[0].n_access, got[0].n_hex] == [1, 1, 1]
    assert got[0].spans.startswith("assign:0:36,hex:9:36,access:42:62")
    assert got[1].base_sha256 == hashlib.sha256(b"assign:15:30").hexdigest()
    assert got[2].spans == ""
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table(spark, texts), tagger).collect()}
    assert clean[0] == 'token = "<secret>" and <secret>' and clean[2] == texts[2]


def test_tagger_knows_secrets_that_no_pattern_matches(spark):
    """All keys, passwords and numbers here are made up for the test."""
    draw = random.Random(7)

    def letters(n, kinds="abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"):
        return "".join(draw.choice(kinds) for _ in range(n))

    known = [f'{prose(i, 30)}\ntoken = "{letters(40, "0123456789abcdef")}"\n{prose(i + 900, 20)}' for i in range(150)]
    numbers = ["2024-05-17", "10.20.30.40", "+4930123456", "version2.1", "3,500,000", "4111111111111111", "ann@mail2.example.com", "JavaScript"]
    plain = [f"{prose(i + 500, 20)} {numbers[i % len(numbers)]} {prose(i + 700, 20)}" for i in range(150)]
    tagger = secrets.learn_tagger(table(spark, known + plain))
    found = 0
    for i in range(100):
        value = letters(draw.randint(10, 24)) + "7"
        text = f"{prose(i, 9)} {('password is', 'connect with key', 'Authorization: Bearer', 'login bob')[i % 4]} {value} {prose(i + 50, 9)}"
        base, more = secrets.find_secrets(text, tagger)
        assert not base
        found += [text[s.start : s.end] for s in more] == [value]
    assert found >= 60
    assert not [t for t in plain if any(secrets.find_secrets(t, tagger))]


def test_tagger_finds_the_best_chain():
    weights = {"key": (0.0, 2.0, 0.5), "more": (0.2, 0.0, 1.0)}
    tagger = secrets.Tagger(weights, [[0.1, 0.0, -1e4], [0.0, -0.5, 0.3], [0.0, -0.5, 0.2]])
    assert tagger.tags([["none"], ["key"], ["more"], ["more"], ["none"]])[:4] == [0, 1, 2, 2]


def test_line_rules_and_counts(spark):
    good = "This is a sentence that nobody would want to lose at all."
    menu = "Home | News | Sport | Weather | Travel"
    texts = [f"{good}\n{menu}\n{good}", "\n".join([menu] * 3 + [good]), " ".join("abcde") * 9]
    got = {r.doc_id: r for r in line_cleaning.judge_lines(table(spark, texts)).collect()}
    assert got[0].n_dup_lines == 1 and got[0].clean_text == good and got[0].n_symbols == 4
    assert not got[1].kept and got[2].base_failed
    assert line_cleaning.line_fault(menu) == "navigation" and line_cleaning.line_fault(good) is None


@pytest.mark.parametrize(
    "line",
    [
        "यह एक साफ वाक्य है जिसे कोई भी खोना नहीं चाहेगा।",
        "এটি একটি পরিষ্কার বাক্য যা কেউ কখনও হারাতে চাইবে না।",
        "یہ ایک صاف جملہ ہے جسے کوئی بھی کھونا نہیں چاہے گا۔",
        "هل هذه جملة واضحة لا يريد أي شخص أن يفقدها أبدا؟",
        "นี่ คือ ประโยค ที่ ดี และ ไม่มี ใคร อยาก จะ เสีย ไป",
    ],
)
def test_sentences_of_other_scripts_stay(line):
    assert line_cleaning.line_fault(line) is None
    assert line_cleaning.line_fault(line.rstrip("।۔؟")) == (None if line[0] == "น" else "punctuation")


def test_wrapped_prose_stays(spark):
    """Made-up paragraphs, each wrapped at 72 characters, and lines that no sentence ends."""
    draw = random.Random(3)
    prose = [" ".join("w" * draw.randint(1, 12) + str(i) for i in range(60)) + "." for _ in range(3)]
    wrapped = "\n\n".join(textwrap.fill(p, 72) for p in prose)
    loose = "\n".join(" ".join(f"{c}{i}" for i in range(9 + 3 * n)) for n, c in enumerate("abcdef"))
    got = {r.doc_id: r for r in line_cleaning.judge_lines(table(spark, [wrapped, loose])).collect()}
    assert got[0].kept and got[0].clean_text == wrapped and got[0].n_removed_lines == 0
    assert not got[1].kept and got[1].n_removed_lines >= 5


def test_mix_meets_its_targets(spark):
    sources = {i: None if i % 10 == 9 else "a" if i % 3 else "b" for i in range(900)}
    texts = [prose(i, 5 + i % 20) for i in range(900)]
    rows = mixing.mixture_shares(table(spark, texts, sources)).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        size[sources[r.doc_id]] += r.size
        target[sources[r.doc_id]] = r.target
        taken[sources[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size and r.taken % r.size == 0
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) < 60 for s in size)
    again = mixing.mixture_shares(table(spark, texts, sources).repartition(5)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}
    mixed = mixing.mix_sources(table(spark, texts, sources))
    assert mixed.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.taken // r.size for r in rows if r.taken})


def test_running_total_leaves_out_late_ranges(spark):
    rows = spark.range(100).withColumn("size", F.lit(2))
    got = running.running_total(rows, "size", "before", ["id"], F.floor(F.col("id") / 10), until=41).collect()
    assert sorted((r.id, r.before) for r in got) == [(i, 2 * i) for i in range(30)]


def test_packing_keeps_every_word_once(spark):
    texts = [prose(i, n) for i, n in enumerate([5000, 4096, 700, 700, 700, 511, 1, 1] + [30] * 60 + list(range(1, 90)))]
    rows = packing.pack_documents(table(spark, texts)).collect()
    covered, bins = {}, {}
    for r in rows:
        covered.setdefault(r.doc_id, []).append((r.start, r.start + r.n_words))
        bins.setdefault(r.bin_id, []).append((r.bin_offset, r.bin_offset + r.n_words, r.capacity, r.bin_words))
    for i, t in enumerate(texts):
        ends = sorted(covered[i])
        assert ends[0][0] == 0 and ends[-1][1] == len(t.split()) and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    for own in bins.values():
        own.sort()
        assert own[0][0] == 0 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
        capacity, used = own[0][2:]
        assert own[-1][1] == used <= capacity == min(c for c in packing.CAPACITIES if c >= used)


def test_packed_pieces_carry_their_text(spark):
    texts = [" \n".join(prose(1, 9000).split()) + "\n", "  one\n\ttwo ", " ", None]
    rows = packing.pack_documents(table(spark, texts)).collect()
    got = {(r.doc_id, r.piece): r.text for r in rows}
    own = texts[0].split()
    assert {k: v for k, v in got.items() if k[0]} == {(1, 0): "one\n\ttwo", (2, 0): "", (3, 0): ""}
    assert [got[0, i] for i in range(3)] == [" \n".join(own[i : i + 4096]) for i in (0, 4096, 8192)]


def test_one_row_of_each_group_of_duplicates_stays(spark):
    a, b, c = prose(1, 50), prose(2, 50), prose(3, 50)
    docs = spark.createDataFrame([(7, a), (7, a), (3, a), (None, b), (None, b), (None, c), (7, c + " x"), (7, prose(4, 50))], "doc_id long, text string")
    got = corpus_pipeline.deduplicate(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(3, a), (None, b), (7, c + " x"), (7, prose(4, 50))])


def test_personal_data_patterns(spark):
    # All addresses and numbers in this test are made up.
    texts = ["a.b@c.de_f@g.hi 300.1.1.1 10.0.0.255", "card 4111 1111-1111 1111, +49 (30) 123-4567 x", "4111111111111112"]
    got = {r.doc_id: r for r in personal_data.scan_personal_data(table(spark, texts)).collect()}
    assert got[0].spans == "email:0:8,email:8:15,ip:26:36"
    assert got[1].spans == "card:5:24,phone:26:43"
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_context_reveals_unknown_numbers(spark):
    # Made-up member numbers; the last one fits no fixed pattern.
    texts = [f"my number{' ' * (i % 2 + 1)}{4111111111111111 if i < 9 else 4111111111111112} please {i}" for i in range(10)]
    texts = [t if i == 9 else t.replace("4111111111111111", f"u{i}@example.org") for i, t in enumerate(texts)]
    got = {r.doc_id: r.n_context for r in personal_data.scan_personal_data(table(spark, texts)).collect()}
    assert got == {i: int(i == 9) for i in range(10)}


def test_one_telling_word_is_enough_and_ordinary_words_tell_nothing(spark):
    # All addresses and numbers in this test are made up.
    seeds = [f"{prose(i, 9)} contact: u{i}@example.org x{i} and of v{i}@example.org y{i}" for i in range(30)]
    hidden = ["030 1234 5678", "AB-12-99-Q7", "7086638319846192", "x9/44821"]
    texts = seeds + [f"{prose(50 + i, 20)} contact: {h} z{i}." for i, h in enumerate(hidden)]
    texts += [f"{'made of wood ' * 20} of {7086638319846000 + i} the" for i in range(40)]
    got = {r.doc_id: r.spans for r in personal_data.scan_personal_data(table(spark, texts)).collect()}
    for i, h in enumerate(hidden, 30):
        start = texts[i].index(h)
        assert got[i] == f"context:{start}:{start + len(h)}"
    assert not any("context" in got[i] for i in got if not 30 <= i < 34)


def test_languages_are_told_apart(spark):
    parts = {"en": "the of and ing th er tion", "de": "der und sch ein ung ich keit", "fr": "les que eau oux et ment la", "es": "el los cion que ar ado mente"}
    draw = random.Random(1)
    rows = [(i, " ".join("".join(draw.choices(p.split(), k=2)) for _ in range(40)), l) for i, (l, p) in enumerate(list(parts.items()) * 40)]
    docs = spark.createDataFrame([*rows, (-1, "12 34", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 3 == 1).collect()}
    assert got[-1].lang_pred == "und"
    assert np.mean([got[i].lang_pred == l for i, _, l in rows if got[i].held_out]) > 0.95


def test_word_scores_equal_their_definition(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT", 2e-3)
    texts = [prose(i, 30, 90).upper() for i in range(40)]
    rows = suffix_tree.score_documents(table(spark, texts), F.col("doc_id") % 4 == 1).collect()
    tokens = {i: [*re.findall(WORD, t.lower()), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 4 != 1 for w in own)
    total = sum(counts.values())
    for r in rows:
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(want) and r.train_tokens == total
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id]) and r.score < 0


def tree_chance(counts, common, word, before):
    """Probability of a word after others, by the definition of the suffix tree."""
    single = {run: n for run, n in counts.items() if len(run) == 1}
    chance = (single.get((word,), 0) + 1) / (sum(single.values()) + len(single) + 1)
    for length in range(1, suffix_tree.DEPTH + 1):
        context = tuple(before[-length:])
        if len(context) < length or not all(w in common for w in context[1:]):
            break
        follow = {run[-1]: n for run, n in counts.items() if run[:-1] == context and n >= suffix_tree.LEAST_TIMES}
        own = {w: (n - suffix_tree.DISCOUNT) / counts[context] for w, n in follow.items()}
        rest = 1 - sum(own.values())
        gain = sum(n * np.log2(own[w] / tree_chance(counts, common, w, context[1:])) for w, n in follow.items())
        if own and gain + (counts[context] - sum(follow.values())) * np.log2(rest) >= suffix_tree.LEAST_GAIN:
            chance = own.get(word, 0) + rest * chance
    return chance


def test_tree_scores_equal_their_definition(spark, monkeypatch):
    for name, value in {"COMMON": 0.04, "FREQUENT": 0.02, "LEAST_GAIN": 8.0}.items():
        monkeypatch.setattr(suffix_tree, name, value)
    draw = random.Random(4)
    phrases = ["of the red house", "of the old river", "in the old mill", "and of the sea", "by"]
    texts = [" ".join(draw.choice(phrases) for _ in range(12)) for _ in range(30)] + ["of the new", "", "the"]
    tokens = {i: [*t.split(), None] for i, t in enumerate(texts)}
    counts = Counter(tuple(own[i : i + n]) for d, own in tokens.items() if d % 4 != 1 for n in range(1, 5) for i in range(len(own) - n + 1))
    known = [run[0] for run in counts if len(run) == 1]
    total = sum(n for run, n in counts.items() if len(run) == 1)
    common = {w for w in known if counts[w,] >= 0.04 * total}
    assert sum(tree_chance(counts, common, w, ["of", "the"]) for w in [*known, "unseen"]) == pytest.approx(1)
    for r in suffix_tree.score_documents(table(spark, texts), F.col("doc_id") % 4 == 1).collect():
        own = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(tree_chance(counts, common, w, own[:i])) for i, w in enumerate(own)), rel=1e-5)


def test_learning_leaves_little_on_disk(spark):
    """Shuffled runs take two bytes each, and are deleted with the step that needed them."""
    folders = [Path(f.getPath()) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {f: f.stat().st_size for folder in folders for f in folder.glob("*/shuffle_*.data")}

    before = shuffled()
    texts = [prose(i, 2000, 10**6) for i in range(60)]
    suffix_tree.score_documents(table(spark, texts), F.col("doc_id") % 4 == 1)
    assert sum(size for f, size in shuffled().items() if f not in before) < 50_000
    batch = suffix_tree._in_ranges([np.arange(0, 1 << 32, 4099, np.uint32)], 3)
    assert batch.nbytes < 2.5 * (1 << 32) / 4099


def test_scoring_deletes_tables_that_it_only_passes_on(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    suffix_tree.score_documents(table(spark, [prose(i, 50, 40) for i in range(8)]), F.col("doc_id") % 4 == 1)
    left = {f.name.split("-")[0] for f in set(folder.iterdir()) - before if not f.name.startswith(".")}
    assert left == {"vocabulary", "hash_filter", "suffix_tree", "text_scores"}


def test_more_text_teaches_more_contexts(spark):
    def contexts(n):
        texts = spark.createDataFrame([(" ".join([prose(i, 12, 10**6)] * 12),) for i in range(n)], "text string")
        words = texts.select(F.explode(F.split("text", " ")).alias("w"))
        vocabulary = texts.mapInArrow(suffix_tree._count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return suffix_tree.learn_contexts(texts, vocabulary, words.count() + n, words.distinct().count() + 1).count()

    assert contexts(200) > 8 * contexts(20) > 0


def test_fingerprints_follow_edits():
    text = prose(1, 500)
    near = text[:1500] + "changed" + text[1507:]
    moved = text[len(text) // 2 :] + text[: len(text) // 2]

    def alike(a, b):
        a, b = fingerprint.fingerprint(a), fingerprint.fingerprint(b)
        return sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) / fingerprint.SLOTS

    assert alike(text, text) == 1 and alike(text, near) > 0.8 > alike(text, moved) > alike(text, prose(2, 500))


def test_pages_of_a_host_agree(spark):
    comments = "<div class='comments'><p>" + "nice post " * 60 + "</div>"
    row = "<html><nav><a href=/>Home</a></nav><div class='post-{0}'><h1>Title {0}</h1><p>One <b>w</b>ord &amp; more<p>two</div>{1}<footer>c</footer>"
    html = [row.format(i, comments if i == 0 else "") for i in range(6)] + ["<div class=box>" + "links elsewhere " * 9 + "</div><div class=post>x</div>", None, "plain <text"]
    docs = spark.createDataFrame([(i, "http://a.example/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_pages(docs).collect()}
    assert [got[i] for i in range(6)] == [f"Title {i} One word & more two" for i in range(6)]
    assert got[6] == "x" and got[7] == "" and got[8] == "plain"


ARTICLE = "<p>" + "The river rose by two metres overnight. " * 8 + "</p>"


@pytest.mark.parametrize("around", ["<body>{}</body>", "<body><main>{}</main></body>", "<body><article>{}</article></body>"])
@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap">{}<div class="sidebar">beside</div></div>',
        '<div class="content no-sidebar">{}</div>',
        '<div class="post social">{}</div><div class="social">beside</div>',
        '<div class="has-menu">{}</div>',
        '<div data-role="form">{}</div><div role="form">beside</div>',
        '<div data-hidden="x">{}</div><div hidden>beside</div>',
        '<div title="The hidden city">{}</div>',
        '<section class="menu-page"><div class="post">{}</div></section><div class="comments"><p>' + "beside " * 900 + "</p></div>",
    ],
)
def test_articles_in_oddly_named_wrappers_stay(around, wrapper):
    text = pages.main_text(around.format(wrapper.format(ARTICLE)), [])
    assert text == ARTICLE[3:-4].strip()
