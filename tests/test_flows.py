"""Rings, holders, removers and prices: hand-worked cases, and plain Python over whole tables.

Addresses, hashes and amounts in the hand-worked cases are made up for the tests.
"""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from ledgerscope.operators import holders, pools_sql, prices, removers, rings
from ledgerscope.plans import pool_jobs, token_jobs
from tests.oracle import AS_OF, assert_same, duck
from tests.test_cases import A, B, C, CREATED, FACTORY, SWAP, X, Y, Z, frame, ts, word

DAY = dt.date(2024, 1, 30)
ZERO = "0x" + "0" * 40


def transfers(spark, rows):
    """Rows of (token, sender, recipient, value, day); each is a transfer of its own."""
    return frame(spark, "token_transfers", [
        dict(token_address=t, from_address=a, to_address=b, value=v, block_timestamp=ts(d), transaction_hash=f"0x{i}", log_index=i)
        for i, (t, a, b, v, d) in enumerate(rows)])


def test_rings_by_hand(spark):
    rows = [(X, A, B, "1", 25), (X, B, C, "1", 25), (X, C, A.upper().replace("0X", "0x"), "1", 26), (X, C, Y, "1", 26), (X, A, B, "1", 27),
            (X, Y, Y, "1", 27), (X, Y, ZERO, "1", 27), (X, ZERO, Y, "1", 27), (X, Y, None, "1", 27),  # no links
            (Y, A, B, "1", 25), (Y, B, A, "1", 1),  # the way back lies before the window
            (Z, A, B, "1", 25), (Z, B, A, "1", 30), (Z, X, Y, "1", 25), (Z, Y, X, "1", 25), (Z, B, X, "1", 25)]  # two rings, linked one way
    got = {tuple(r) for r in rings.wash_trade_rings(transfers(spark, rows), DAY).collect()}
    assert got == {(X, A, A, 3, 2, 1), (X, B, A, 3, 1, 2), (X, C, A, 3, 1, 1), (Z, A, A, 2, 1, 1), (Z, B, A, 2, 1, 1), (Z, X, X, 2, 1, 1), (Z, Y, X, 2, 1, 1)}
    assert rings.wash_trade_rings(transfers(spark, []), DAY).count() == 0


def expected_rings(links):
    """Members of each ring by plain reachability."""
    after = defaultdict(set)
    for token, a, b in links:
        after[token, a].add((token, b))

    def reach(node):
        seen, todo = set(), [node]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    reached = {node: reach(node) for node in list(after)}
    found = {}
    for node, seen in reached.items():
        ring = {x for x in seen if node in reached.get(x, ())}
        if len(ring) > 1:
            found[node] = (min(x[1] for x in ring), len(ring))
    sent, received = Counter(), Counter()
    for token, a, b in links:
        if (token, a) in found and found[token, a] == found.get((token, b)):
            sent[token, a] += 1
            received[token, b] += 1
    return {(*node, *ring, sent[node], received[node]) for node, ring in found.items()}


def test_rings_of_random_links(spark):
    pick = random.Random(5)
    name = lambda i: "0x" + format(i, "040x")
    links = [(t, name(a), name(b)) for t in (X, Y) for a, b in ((pick.randint(1, 60), pick.randint(1, 60)) for _ in range(80)) if a != b]
    links += [(Z, name(i), name(i % 30 + 1)) for i in range(1, 31)] + [(Z, name(i), name(i + 1)) for i in range(40, 60)]  # a long ring and a chain
    got = {tuple(r) for r in rings.wash_trade_rings(transfers(spark, [(*x, "1", 25) for x in links]), DAY).collect()}
    assert got == expected_rings(links) and len([r for r in got if r[0] == Z]) == 30


def rows_of(data_dir, sql):
    return duck(data_dir).sql(sql).fetchall()


def test_rings_of_whole_table(spark, sf001):
    links = rows_of(sf001, f"""SELECT lower(token_address), lower(from_address), lower(to_address) FROM token_transfers
        WHERE block_timestamp >= TIMESTAMPTZ '{AS_OF} 00:00:00+00' - INTERVAL 7 DAY AND block_timestamp < TIMESTAMPTZ '{AS_OF} 00:00:00+00' + INTERVAL 1 DAY
          AND lower(from_address) <> lower(to_address) AND '{ZERO}' NOT IN (from_address, to_address)""")
    got = {tuple(r) for r in token_jobs.run_wash_trade_rings(spark, sf001).collect()}
    assert got == expected_rings(links) and got


def expected_shares(rows):
    """Each row is (token, sender, recipient, value), once per transfer."""
    balance = defaultdict(Counter)
    for token, a, b, v in rows:
        held = balance[token]
        if re.fullmatch("[0-9]+", v):
            held[a] -= int(v)
            if b is not None:
                held[b] += int(v)
    found = {}
    for token, held in balance.items():
        best = sorted((-v, a) for a, v in held.items() if v > 0 and a != ZERO)
        total = -sum(v for v, _ in best)
        shares = [float(Fraction(-sum(v for v, _ in best[:n]), total)) for n in (1, 100)] if best else [None, None]
        found[token] = (len(best), best[0][1] if best else None, *shares)
    return found


def assert_shares(got, want):
    assert len(got) == len(want)
    for r in got:
        n, top, *shares = want[r.token_address]
        assert (r.holders, r.top_holder) == (n, top)
        assert [r.top_share, r.top100_share] == pytest.approx(shares) if n else r.top_share is r.top100_share is None


def test_holder_shares_by_hand(spark):
    big = 10**78 + 7
    rows = [(X, ZERO, A, str(big), 1), (X, A, B, str(big - 1), 2), (X, A, None, "000", 2), (Y, ZERO, A, "5", 2), (Y, A, None, "5", 2),
            (Z, ZERO, B, "3", 2), (Z, ZERO, A, "3", 2), (Z, A, C, "-1", 2), (Z, A, C, "1e3", 2), (Z, ZERO, A, "9", 31)]
    table = transfers(spark, rows)
    got = holders.token_holder_shares(table.union(table), DAY).collect()  # delivered twice
    assert_shares(got, expected_shares([r[:4] for r in rows if r[4] <= 30]))
    by = {r.token_address: r for r in got}
    assert (by[X].holders, by[X].top_holder, by[Y].holders, by[Z].top_holder, by[Z].top_share) == (2, B, 0, A, 0.5)
    assert holders.token_holder_shares(transfers(spark, []), DAY).count() == 0


def test_holders_of_missing_tokens_and_senders(spark):
    rows = [(None, ZERO, A, "5", 2), (X, None, A, "7", 2), (X, ZERO, B, "x", 2), (Y, ZERO, A, None, 2)]
    got = {tuple(r) for r in holders.token_holder_shares(transfers(spark, rows), DAY).collect()}
    assert got == {(None, 0, None, None, None), (X, 1, A, 1.0, 1.0), (Y, 0, None, None, None)}


def test_holder_shares_bring_copies_together_once(spark, sf001):
    """All scans read the same columns, so the shuffle that drops copies of transfers is shared."""
    plan = token_jobs.run_token_holder_shares(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"ReadSchema: \S+", plan))) == 1


def test_holder_shares_of_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = rows_of(folder, f"""SELECT DISTINCT ON (transaction_hash, log_index) lower(token_address), lower(from_address), lower(to_address), value
            FROM token_transfers WHERE block_timestamp < TIMESTAMPTZ '{AS_OF} 00:00:00+00' + INTERVAL 1 DAY""")
        assert_shares(token_jobs.run_token_holder_shares(spark, folder).collect(), expected_shares(rows))


def test_removers_by_hand(spark):
    tx = frame(spark, "chain_transactions", [dict(hash=h, from_address=a, block_timestamp=ts(1)) for h, a in
                                             [("0xAB", A), ("0xab", A), ("0x1", B), ("0x2", C), ("0x3", X), ("0x4", A)]])
    burn = lambda pool, h, liq, name="Burn", day=25: dict(pool_address=pool, tx_hash=h, liq=liq, event_name=name, block_timestamp=ts(day))
    lp = frame(spark, "lp_events", [burn(Y, "0xaB", 1.0), burn(Y, "0xaB", 1.0), burn(Z, "0x4", None), burn(Y, "0x1", 2.0), burn(Z, "0x2", 4.0), burn(Z, "0x1", 8.0),
                                    burn(C, "0x3", 9.0), burn(Y, "0x9", 3.0), burn(Y, "0x3", 1.0, "burn"), burn(Y, "0x3", 1.0, day=1)])
    got = {tuple(r) for r in removers.liquidity_removers(lp, tx, DAY).collect()}
    assert got == {(A, 3, 2, 2.0, 2), (B, 2, 2, 10.0, 2), (C, 1, 1, 4.0, 2), (X, 1, 1, 9.0, 0), (None, 1, 1, 3.0, None)}
    assert removers.liquidity_removers(lp.limit(0), tx, DAY).count() == 0


def test_removers_of_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(pool_jobs.run_liquidity_removers(spark, folder), pools_sql.LIQUIDITY_REMOVERS_SQL, folder)


def test_prices_by_hand(spark):
    protocols = frame(spark, "protocols", [dict(version="v2", factory=FACTORY, created_topic=CREATED, pool_word=0, swap_topic=SWAP)])
    created = dict(address=FACTORY, topics=[CREATED, "0x" + word(X[2:]), "0x" + word(Y[2:])], data="0x" + word(A[2:]), block_timestamp=ts(2))
    swap = lambda day, *amounts, pool=A: dict(address=pool, topics=[SWAP], data="0x" + "".join(word(format(a, "X")) for a in amounts), block_timestamp=ts(day))
    big = 2**256 - 1
    logs = frame(spark, "logs", [created, created, swap(25, 10, 0, 0, 30), swap(25, 0, 50, 30, 0), swap(27, big, big, big, 0), swap(28, 0, 5, 0, 0), swap(29, 1, 1, 0, 0),
                                 swap(29, 1, 1, 0), swap(29, 1, 1, 1, 1, pool=B), swap(1, 1, 1, 1, 1)])
    got = [tuple(r)[3:] for r in prices.pool_daily_prices(logs, protocols, DAY).orderBy("d").collect()]
    day = lambda d: dt.date(2024, 1, d)
    assert got == [(day(25), 2, 40.0, 80.0, 2.0, None), (day(27), 1, 2.0**257, 2.0**256, 0.5, 0.25), (day(28), 1, 0.0, 5.0, None, None), (day(29), 1, 1.0, 1.0, 1.0, None)]


def test_prices_of_whole_tables(spark, sf001, odd):
    """Volumes against the amounts of the same pool events, added up in Python."""
    for folder in (sf001, odd):
        known = Counter((r.pool_address, r.token0, r.token1) for r in pool_jobs.run_pool_registry(spark, folder).distinct().collect())
        topics = [r[0].lower() for r in rows_of(folder, "SELECT DISTINCT swap_topic FROM protocols WHERE swap_topic IS NOT NULL")]
        want = defaultdict(lambda: [0, 0, 0])
        for pool, day, topic, data in rows_of(folder, f"""SELECT lower(address), CAST(timezone('UTC', block_timestamp) AS DATE), lower(topics[1]), data FROM logs
                WHERE CAST(timezone('UTC', block_timestamp) AS DATE) BETWEEN DATE '{AS_OF}' - 7 AND DATE '{AS_OF}'"""):
            if topic in topics and len(data) >= 258:
                amounts = [int(data[2 + 64 * i:66 + 64 * i], 16) for i in range(4)]
                for row in (k for k in known if k[0] == pool):
                    for i, n in enumerate((1, amounts[0] + amounts[2], amounts[1] + amounts[3])):
                        want[(*row, day)][i] += n
        got = {tuple(r)[:4]: tuple(r)[4:7] for r in pool_jobs.run_pool_daily_prices(spark, folder).collect()}
        assert got and got.keys() == want.keys()
        assert all(got[k] == pytest.approx([float(x) for x in want[k]]) for k in want)
