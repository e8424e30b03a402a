"""Token counts, alignment and search against the tokenizer libraries and plain Python, on small rows with odd ones.

All texts below are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerscope.llm import alignment, search
from ledgerscope.llm.tokencounts import default_pieces, token_counts, transducer

WORDS = "the The lighthouse über naïve 漢字 かな 1234 x=y() don't 🙂 é   　 \t \n".split(" ")
SCHEMA = "doc_id long, text string, row long, part string, n_a int"


def prose(seed: int, n: int, between: str = "  ") -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice(["", " ", between]) for _ in range(n))


TEXTS = [None, "", " ", "  a  b ", "a\nb", "<s> x</s> <|endoftext|><0x41>", "a ▁ b", "a" * 3000, "the" * 700, " " * 900,
         prose(1, 400), prose(1, 400), prose(2, 9), *[prose(i, 60) for i in range(3, 40)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, copies, and other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 5) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts(docs, nothing):
    pieces = SentencePieceProcessor(model_file=default_pieces())
    got = {(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts(docs).collect()}
    assert got == {(i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert token_counts(nothing).count() == 0


def test_counts_of_random_characters():
    pieces, pick = SentencePieceProcessor(model_file=default_pieces()), random.Random(7)
    texts = ["".join(pick.choice("aeionrst  .é漢TH1\n") for _ in range(pick.randint(0, 600))) for _ in range(300)]
    assert transducer(default_pieces()).count(texts).tolist() == [len(x) for x in pieces.encode(texts)]


def expected_alignment(texts):
    """The groups of both token streams, found offset by offset."""
    tools, found, count = alignment.aligner(alignment.default_bytes(), default_pieces()), [], Counter()
    for text in texts:
        a = tools.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tools.b.encode(text) if text else []
        if not text or not tools.spell_out(" " + text, a, b):
            found.append(None)
            continue
        groups, of_a, of_b, ahead = [], [], [], 0
        right = iter(b)
        for i in a:
            of_a.append(i)
            ahead += len(tools.a_bytes[i])
            while ahead > 0:
                of_b.append(next(right))
                ahead -= len(tools.b_bytes[of_b[-1]])
            if not ahead:
                groups.append((of_a, of_b))
                of_a, of_b = [], []
        count.update((x[-1], y[-1]) for x, y in groups)
        found.append((len(a), len(b), groups))
    return found, count


@pytest.mark.parametrize("piece", [1 << 16, 64])
def test_alignment(spark, docs, nothing, monkeypatch, piece):
    """The same result whether texts are aligned whole or in many pieces."""
    monkeypatch.setattr(alignment, "PIECE_BYTES", piece)
    found, count = expected_alignment(TEXTS)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    got = {r.doc_id: r for r in alignment.aligned_documents(docs).collect()}
    assert len(got) == len(TEXTS) and found[6] is None and found[5]
    for i, want in enumerate(found):
        row = got[i]
        numbers = row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum
        if want is None:
            assert (*numbers, row.groups_sha256) == (0, 0, 0, 0, 0, 0, "")
            continue
        links = [(a[-1], b[-1]) for a, b in want[2]]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in want[2])
        assert row.groups_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert numbers == (want[0], want[1], len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
    assert alignment.aligned_documents(nothing).count() == 0


def test_fragments_compose_in_any_order():
    """Fragments of any byte ranges, composed pairwise from either side, give the groups of the whole."""
    pick = random.Random(3)
    for _ in range(200):
        end = pick.randint(1, 60)
        ends = [sorted({*pick.sample(range(1, end + 1), pick.randint(0, end)), end}) for _ in "ab"]
        ids = [[pick.randint(0, 99_999) for _ in e] for e in ends]
        whole = alignment.fragment(ids[0], ends[0], ids[1], ends[1])
        cuts = [0, *sorted(pick.sample(range(1, end + 1), pick.randint(0, min(end, 6)))), end]
        parts = [alignment.fragment(*(x for i, e in zip(ids, ends) for x in alignment.ending_within(i, e, {"low": a, "high": b})))
                 for a, b in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            i = pick.randrange(len(parts) - 1)
            parts[i:i + 2] = [alignment.compose(*parts[i:i + 2])]
        assert parts[0] == whole or alignment.groups_of(parts[0]) == alignment.groups_of(whole) and parts[0].tail == "|"


def expected_ranking(texts, items, top):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = lambda x: pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), x or ""))
    held = [Counter(split(t)) for t in texts]
    n, df = [sum(c.values()) for c in held], Counter(t for c in held for t in c)
    n_docs, total, rows = sum(x > 0 for x in n), sum(n), set()
    for item, text in items:
        scores = [sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                      * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * n[i] * n_docs // total))) for t in split(text)) for i, c in enumerate(held)]
        best = sorted((-s, i) for i, s in enumerate(scores) if s > 0)[:top]
        rows |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    return rows


@pytest.mark.parametrize("block", [1_000, 2])
def test_search(spark, docs, nothing, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_QUERIES", block)
    items = [("a", "the LIGHTHOUSE the naïve"), ("b", prose(5, 40)), ("c", None), ("d", "..."), ("e", "漢字 unknown"), ("f", "über 1234 x y")]
    rows = spark.createDataFrame(items, "item_id string, text string")
    got = search.ranked_documents(docs, rows, 4)
    assert {tuple(r) for r in got.collect()} == expected_ranking(TEXTS, items, 4)
    assert search.ranked_documents(nothing, rows).count() == search.ranked_documents(docs, rows.where("false")).count() == 0


def test_search_among_repeated_rows(spark, docs):
    """Each copy of a row takes a rank of its own; rows without an id come last among equals."""
    rows = spark.createDataFrame([(3, "red fox"), (3, "red fox"), (None, "red fox"), (1, "blue whale"), (2, "green frog")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "fox")], "item_id string, text string")
    assert [r.doc_id for r in search.ranked_documents(rows, items).orderBy("rank").collect()] == [3, 3, None]
