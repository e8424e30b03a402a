"""Every operator against a brute-force version or an exact round trip, on small rows with odd ones.

All texts, chat turns and pages below are made up for the tests.
"""

import random
import re
import time
import zlib
from collections import Counter
from functools import reduce
from hashlib import md5
from operator import xor

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscope.llm import substrings
from ledgerscope.llm.conversations import render_conversations
from ledgerscope.llm.decontaminate import contamination, remove_contaminated
from ledgerscope.llm.encoding import default_vocabulary
from ledgerscope.llm.html import extract_pages, main_text
from ledgerscope.llm.lines import recurring_line_report, templates, text_lines, without_recurring_lines
from ledgerscope.llm.packing import pack_documents
from ledgerscope.llm.quality import held_out, keep_good, quality_scores
from ledgerscope.llm.simhash import near_duplicates, one_of_each
from ledgerscope.llm.sketches import as_text, digests, fingerprint, likeness
from ledgerscope.llm.tokenfiles import FREQUENT, compress, expand, read_token_files, write_token_files
from ledgerscope.llm.storage import new_path

SCHEMA = "doc_id long, text string, score double, _hits string, spans string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "To", "é", "ri", "on", "sch"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


PASSAGE = prose(1, 60)
TEXTS = [None, "", "  \n ", "one", prose(2, 90), prose(2, 90), prose(3, 50) + " " + PASSAGE, PASSAGE + "\n" + prose(4, 9),
         "la " * 80, prose(5, 6000), PASSAGE, "Hello, WORLD's 12.5!! <|endoftext|> ß", prose(2, 90) + " more"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, copies, and other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1.5, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("busy", [5_000, 0])
def test_duplicate_spans(docs, nothing, monkeypatch, busy):
    monkeypatch.setattr(substrings, "BUSY_PHRASES", busy)  # 0: every anchor is indexed by window
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substrings.duplicate_spans(docs).collect()}
    for i, w in enumerate(words):
        hit = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(hit))
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in hit)
        assert sum(s.length for s in got[i].spans) == len(hit)
    assert substrings.duplicate_spans(nothing).count() == 0


def ids_of(text):
    return Tokenizer.from_file(default_vocabulary()).encode(text or "", add_special_tokens=False).ids + [1]


def test_token_files_round_trip(spark, docs, nothing):
    path = new_path(spark, "test-tokens")
    write_token_files(docs, path, default_vocabulary())
    start = 0
    for row in read_token_files(spark, path).orderBy("doc_id").collect():
        ids = ids_of(TEXTS[row.doc_id])
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert start == sum(len(ids_of(t)) for t in TEXTS)
    write_token_files(nothing, path + "-empty", default_vocabulary())
    assert read_token_files(spark, path + "-empty").count() == 0


def test_no_frequent_pair_is_left():
    ids = np.tile(np.arange(1000), 100)
    symbols, counts, rules = compress(ids, np.array([0, len(ids)]))
    assert max(Counter(zip(symbols[:-1], symbols[1:])).values()) < FREQUENT and counts.tolist() == [len(symbols)]
    assert np.array_equal(expand(symbols, rules), ids)


def test_packing(docs, nothing):
    rows = pack_documents(docs, capacity=256).collect()
    places, ids = {}, {i: np.array(ids_of(t), "<u4") for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(map(len, ids.values()))
    assert sum(r.length for r in rows) == total and len(places) <= total / 256 * 1.1 + 1
    assert pack_documents(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    def simhash(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks, root = [simhash(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        root = [min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3) for a in marks]
    got = near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got} == set(zip(range(len(TEXTS)), marks, root))
    kept = one_of_each(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert near_duplicates(nothing).count() == 0


def test_one_of_each_without_ids(spark):
    """Different texts stay apart when their ids are missing or the same."""
    texts = [prose(i, 90) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (None, None)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter({*rows} - {(None, texts[4])})


def test_contamination(spark, docs, nothing):
    items = spark.createDataFrame([("b", PASSAGE.upper().replace("É", "é")), ("a", " ".join(PASSAGE.split()[5:25])), ("short", "one"),
                                   ("none", None), ("dots", "...")], "item_id string, text string")
    got = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert {i for i, r in got.items() if r.n_hit} == {3, 6, 7, 10}
    assert got[10].n_hit == got[10].n_words == 60 and got[10].item_ids == ["a", "b"] and got[3].item_ids == ["short"]
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 4
    cut = {r.doc_id: r.text for r in remove_contaminated(docs, items, spans_only=True).collect()}
    assert cut[6].strip() == prose(3, 50) and cut[7].strip() == prose(4, 9) and cut[4] == TEXTS[4] and cut[0] is None
    assert contamination(nothing, items).count() == 0
    assert contamination(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_recurring_lines(spark, nothing):
    story = "\n".join(prose(i, 12) for i in (70, 71, 72))
    texts = [f"{prose(i, 12)}\nPrinted on day {i} of the year\nMail any question about this very page to {'anna bert carl dora emil fred'.split()[i % 6]} at once"
             f"\n{prose(i + 50, 12)}" for i in range(12)] + [story] * 9 + [None, "", "\n\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in recurring_line_report(rows).collect()}
    assert all(got[i].kept_text == f"{prose(i, 12)}\n{prose(i + 50, 12)}" and got[i].n_dropped == 2 for i in range(12))
    assert all(got[i].kept_text == texts[i] and not got[i].n_dropped for i in range(12, 24))  # copies stay whole
    assert without_recurring_lines(nothing).columns == nothing.columns and recurring_line_report(nothing).count() == 0


def test_recurring_blocks_of_lines(spark):
    """All lines of a longer footer go, also if many near copies hold it; the copies' own lines stay."""
    footer = [prose(i, 6) for i in (80, 81, 82)]
    own = [[prose(100 + 9 * i + j, 12) for j in range(5)] for i in range(6)]
    story = [prose(i, 12) for i in range(200, 208)]
    copies = [[*story[:i], prose(300 + i, 12), *story[i + 1:]] for i in range(8)]
    rows = spark.createDataFrame([(i, "\n".join(x + footer)) for i, x in enumerate(own + copies)], "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in recurring_line_report(rows).collect()}
    assert got == {i: "\n".join(x) for i, x in enumerate(own + copies)}


def word(i: int) -> str:
    return "".join("abcdefghij"[int(d)] for d in str(i))


def test_unrelated_lines_of_a_leaf(spark):
    """Lines that only begin alike stay, however many there are."""
    texts = [f"We all know {word(i)} {word(i + 5000)}\n{prose(i, 9)}\n{prose(i + 5000, 9)}" for i in range(1000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert recurring_line_report(rows).where("n_dropped > 0").count() == 0


def test_template_among_more_frequent_lines(spark):
    """A template with a new name in every text is found beside many lines that are more frequent."""
    lines = [f"We all know that {word(i)} is at home" for i in range(12)]
    others = ["We all know that " + prose(600 + i // 3, 4) for i in range(60)]
    rows = spark.createDataFrame([(i, f"{prose(i, 9)}\n{x}\n{prose(i + 700, 9)}") for i, x in enumerate(lines + others)], "doc_id long, text string")
    assert {r.doc_id for r in recurring_line_report(rows).where("n_dropped = 1").collect()} == set(range(12))


def test_templates_of_short_lines(spark):
    """Any two lines of a leaf that differ in one token share a template, and all members agree with its leader."""
    rng = random.Random(5)
    lines = sorted({" ".join(["We", "all", "know", *(rng.choice("abcd") for _ in range(n))]) for n in (2, 3, 4, 6) for _ in range(25)})
    rows = text_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string"))
    line_of = {r.pattern: r.line.split() for r in rows.collect()}
    held = {}
    for r in templates(rows).collect():
        held.setdefault(r.pattern, set()).add(r.template)
    agree = lambda x, y: len(x) == len(y) and sum(a != b for a, b in zip(x, y)) <= 1
    assert all(agree(line_of[p], line_of[t]) for p, found in held.items() for t in found)
    pairs = [(p, q) for p in line_of for q in line_of if p < q and agree(line_of[p], line_of[q])]
    assert len(pairs) > 50 and all(held[p] & held[q] for p, q in pairs)


def test_quality(spark, docs, nothing):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 60).split())) for i in range(240)]
    frame = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(None, 1), (5000, 0)], "doc_id long, quality int")
    scored = quality_scores(frame, labels).where(held_out(F.col("doc_id")) & (F.col("doc_id") < 999)).collect()
    assert len(scored) > 30 and all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scored)
    assert keep_good(docs, labels).columns == docs.columns
    assert quality_scores(nothing, labels.where("false")).count() == 0


def labelled(kind: str) -> list[tuple[str, int]]:
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    text = lambda i: " ".join(pick.choices(words, k=60))
    return [{"last word": (text(i) + (" good" if i % 2 else " bad"), i % 2), "one word": (["bad", "good"][i % 2], i % 2),
             "by chance": (text(i), pick.randint(0, 1)), "one label": (text(i), 1)}[kind] for i in range(1500)]


@pytest.mark.parametrize("kind", ["last word", "one word", "by chance", "one label"])
def test_quality_stays_finite(spark, kind):
    """Scores are probabilities whatever the labels are, and a single telling word is learned."""
    rows = [(i, text, label) for i, (text, label) in enumerate(labelled(kind))]
    docs, labels = (spark.createDataFrame(rows, "doc_id long, text string, quality int").select("doc_id", c) for c in ("text", "quality"))
    scored = quality_scores(docs, labels).withColumn("new", held_out(F.col("doc_id"))).collect()
    assert len(scored) == 1500 and all(0 <= r.score <= 1 for r in scored)
    kept = {r.doc_id for r in keep_good(docs, labels).collect()}
    assert kept == {r.doc_id for r in scored if r.score >= 0.7}
    if kind in ("last word", "one word"):
        assert all((r.score > 0.5) == r.doc_id % 2 for r in scored if r.new)


def test_page_text(spark):
    page = """<html><head><title>No</title><script>if (a<b) {}</script></head><body><nav><a>Home</a></nav><article><h1>A &amp; B</h1>
      <p>First  <i>part</i>&nbsp;here<br>and on<p>Second part with a few words<div class="ad"><p>Buy now</p></div></article>
      <div id=comments><p>I like this page a lot</p></div><footer>Imprint</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "just a few plain words")],
                                 "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_pages(rows).collect()}
    assert got == {1: "A & B\nFirst part here and on\nSecond part with a few words", 2: "", 3: "", 4: "just a few plain words"}


def test_page_text_around_long_boxes():
    """A short lead before a long advert and a short ending after one belong to the article."""
    advert = f'<div class="ad"><p>{prose(1, 150)}</p></div>'
    page = f"<body><article><h1>Head</h1><p>A short lead</p>{advert}<p>{prose(2, 60)}</p>{advert}<p>The end</p></article></body>"
    assert main_text(page) == f"Head\nA short lead\n{prose(2, 60)}\nThe end"


@pytest.mark.parametrize("part", ["<div><p>word</p>", "<a '", "<!", "<b>x<li>", "<i></b>", "<p>a <i>b", '<a title="'])
def test_broken_pages_take_linear_time(part):
    """A page that is ten times as long takes no more than about ten times as long to read."""
    def seconds(n):
        start = time.process_time()
        main_text("<body><p>Some words</p>" + part * n)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.02)


def test_page_text_after_open_quote():
    """A quote that is never closed hides no text behind its tag."""
    assert main_text("<article><p>One two three</p><p title='x>Four five six</p><p>Seven eight</p></article>").endswith("Four five six\nSeven eight")


def test_fingerprints(spark):
    lines = [prose(i, 12) for i in range(400)]
    pairs = [(lines[:a], lines[b:c]) for a, b, c in [(9, 0, 9), (9, 3, 12), (0, 0, 0), (0, 0, 5), (200, 150, 400), (20, 50, 90), (40, 1, 40)]]
    rows = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(pairs)], "i long, a string, b string")
    arrays = rows.select("i", digests(F.col("a")).alias("a"), digests(F.col("b")).alias("b"))
    got = arrays.select("i", likeness(F.col("a"), F.col("b")).alias("near"), as_text(fingerprint(F.col("a"))).alias("fa"),
                        as_text(fingerprint(F.col("b"))).alias("fb")).orderBy("i").collect()
    for row, (a, b) in zip(got, pairs):
        assert row.near == pytest.approx(len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1.0)
        assert (row.fa == row.fb) == (a == b)


def test_fingerprint_cells(spark):
    """The sketch against plain Python; the scans for a cell's digests compare places found beforehand."""
    def cells(found):
        for table in range(3):
            for at in range(8):
                inside = [d for d in found if (d % 2**64 >> 18 * table) % 8 == at]
                check = reduce(xor, [xxhash.xxh64(d.to_bytes(8, "little", signed=True), seed=42).intdigest() for d in inside], 0)
                yield f'{{"n":{len(inside)},"digests":{reduce(xor, inside, 0)},"checks":{check - 2**64 * (check >= 2**63)}}}'

    arrays = [[], [0], [-1, 5], [random.Random(3).randrange(-2**63, 2**63) for _ in range(40)]]
    rows = spark.createDataFrame(list(enumerate(arrays)), "i int, found array<long>")
    got = rows.select(as_text(fingerprint(F.col("found"))).alias("name")).orderBy("i").collect()
    assert [r.name for r in got] == [md5(f"[{','.join(cells(a))}]".encode()).hexdigest() for a in arrays]
    assert not [x for x in str(fingerprint(F.col("found"))).split("filter(")[1:] if "pmod" in x or "xxhash64" in x]


def test_fingerprints_of_edited_lines(spark):
    """A short text with a new ending, and a long line with an insertion near its start, stay alike."""
    short, line = "One is here. Two is there. ", prose(7, 900)
    rows = spark.createDataFrame([(short + "Three was.", short + "Four came."), (line, line[:30] + "new" + line[30:])], "a string, b string")
    near = [r.near for r in rows.select(likeness(digests(F.col("a")), digests(F.col("b"))).alias("near")).collect()]
    assert near[0] == pytest.approx(0.5) and near[1] > 0.9


def test_conversations(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    logged = {1: chat[:2], 2: chat, 3: chat, 4: chat[:1] + [("assistant", "other")], 5: chat[1:2]}
    rows = [(c, t, r, x) for c, turns in logged.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in render_conversations(turns).collect()}
    assert {c: r.n_turns for c, r in got.items()} == {2: 4, 4: 2, 5: 1}
    assert got[5].text == "<|im_start|>assistant\nhello<|im_end|>\n"
    assert render_conversations(turns.where("false")).count() == 0
