"""Funding groups, money trails, the test of the alert rules on past weeks, and ingestion of raw tables.

Addresses, payments and deliveries are made up for the tests.
"""

import datetime as dt
import random
import uuid
from decimal import Decimal

from ledgerscope.operators import backtest, funding, ingest
from ledgerscope.plans import ingest_jobs
from ledgerscope.sources.sinks import checkpoint_root
from tests.test_cases import A, B, C, X, Y, Z, frame, ts

AS_OF = "2024-01-30"


def address(i):
    return f"0x{i:040x}"


def paid(source, target, at, value=1, status=1, **more):
    return dict(hash=f"{source}{target}{at}", from_address=source, to_address=target, block_timestamp=at, value=Decimal(value), receipt_status=status) | more


def burn(name, at, pool=X, liq=2.0, sender=None):
    """A removal, and the transaction of its sender."""
    event = dict(event_name="Burn", pool_address=pool, liq=liq, block_timestamp=at, tx_hash=name.upper())
    return event, dict(hash=name, from_address=sender, to_address=pool, value=Decimal(0), block_timestamp=at)


def tables(spark, burns, payments):
    events = [e for e, _ in burns]
    return frame(spark, "lp_events", events), frame(spark, "chain_transactions", [t for _, t in burns if t["from_address"]] + payments)


def test_funding_groups_match_union_find(spark):
    """Chains, trees and cycles of funders, each with all its addresses."""
    rng = random.Random(3)
    up = {i: rng.choice([j for j in range(max(0, i - 9), min(120, i + 3)) if j != i]) for i in rng.sample(range(120), 90)}
    up |= {i: i + 1 for i in range(200, 260)} | {260: 230}
    root = {i: i for i in {*up, *up.values()}}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in up.items():
        low, high = sorted((find(i), find(j)))
        root[high] = low
    links = spark.createDataFrame([(address(i), address(j)) for i, j in up.items()], "address string, up string")
    got = {r.address: (r.group_id, r.wallets) for r in funding.funding_groups(links).collect()}
    sizes = {}
    for i in root:
        sizes[find(i)] = sizes.get(find(i), 0) + 1
    assert got == {address(i): (address(find(i)), sizes[find(i)]) for i in root}
    assert funding.funding_groups(links.limit(0)).count() == 0


def test_coordinated_drains(spark):
    """A and B were funded by C; a service that funded many, a failed payment and a later one link nobody."""
    service = address(5)
    many = [paid(service, address(100 + i), ts(2)) for i in range(3)]
    burns = [burn("0x1", ts(25), X, 2.0, A), burn("0x2", ts(26), Y, None, B.upper().replace("0X", "0x")), burn("0x3", ts(27), X, 3.0, B),
             burn("0x4", ts(27), Z, 4.0, Z), burn("0x5", ts(27), Z, 9.0, None), burn("0x6", ts(3), Z, 9.0, A)]
    payments = many + [paid(C, A, ts(1)), paid(C, A, ts(1)), paid(C, B, ts(3)), paid(Z, B, ts(4)), paid(service, Z, ts(1)), paid(A, service, ts(1)),
                       paid(A, Y, ts(1), status=0), paid(A, X, ts(1), value=0), paid(Z, Z, ts(1)), paid(A, address(7), ts(31))]
    got = {tuple(r) for r in funding.coordinated_drains(*tables(spark, burns, payments), AS_OF, service_size=3).collect()}
    assert got == {(A, 3, 2, 3, 2, 5.0), (Z, 1, 1, 1, 1, 4.0)}


def test_drain_money_trail(spark):
    """Only later payments carry on; a longer trail can arrive sooner, but the fewest payments are counted."""
    burns = [burn("0x1", ts(25, 1), X, 2.0, A), burn("0x2", ts(28), X, 2.0, Z), burn("0x3", ts(28), X, 2.0, None)]
    payments = [paid(A, B, ts(25, 3)), paid(B, C, ts(25, 2)), paid(B, X, ts(25, 4)), paid(X, Y, ts(25, 5)), paid(A, Y, ts(25, 9)), paid(B, Y, ts(25, 5)),
                paid(Y, Z, ts(26)), paid(B, address(1), ts(25, 3)), paid(Y, A, ts(27)), paid(B, None, ts(27)), paid(B, address(2), ts(31))]
    payments += payments[:3]
    got = {r.address: (r.reached_at.replace(tzinfo=None), r.hops, r.paid_by) for r in
           funding.drain_money_trail(*tables(spark, burns, payments), AS_OF).collect()}
    at = lambda *when: ts(*when).astimezone().replace(tzinfo=None)
    assert got == {A: (at(25, 1), 0, None), B: (at(25, 3), 1, A), X: (at(25, 4), 2, B), Y: (at(25, 5), 1, min(B, X)), Z: (at(26), 0, Y)}
    assert funding.drain_money_trail(*tables(spark, burns[2:], payments), AS_OF).count() == 0


def test_rule_scores(spark):
    rows = [(4.0, 0.1, 0.0, True), (3.0, 0.7, None, False), (None, None, 1.0, True), (None, 0.6, 0.0, True)]
    rated = spark.createDataFrame(rows, "vol_z double, top100_share double, lp_removed_7d double, drained boolean")
    day = dt.date(2024, 1, 2)
    got = {r.rule: tuple(r)[2:] for r in backtest.rule_scores(rated, day).collect()}
    assert got == {"vol_z": (4, 1, 3, 1, 1.0, 1 / 3), "top100_share": (4, 1, 3, 0, 0.0, 0.0), "lp_removed_7d": (4, 1, 3, 1, 1.0, 1 / 3), "any": (4, 3, 3, 2, 2 / 3, 2 / 3)}
    assert {tuple(r)[2:] for r in backtest.rule_scores(rated.limit(0), day).collect()} == {(0, 0, 0, 0, None, None)}


def test_clean_rows(spark):
    """Copies in another case go, the earliest stays; broken addresses and hashes are set apart."""
    full = lambda digit: "0x" + digit * 64
    log = lambda tx, index, at, where=A, topic="0xAB": dict(transaction_hash=tx, log_index=index, block_timestamp=at, address=where, topics=[topic, None], data="0xFF")
    rows = [log(full("a"), 1, ts(3)), log(full("A"), 1, ts(2)), log(full("a"), 2, ts(3)), log(full("a"), 2, ts(3)), log(full("b"), 1, ts(3), A + "\n"),
            log("0x12", 1, ts(2)), log(None, 1, ts(2)), log(full("c"), 1, ts(4), None)]
    raw = frame(spark, "logs", rows)
    clean = ingest.clean_rows(raw, ingest.KEYS["logs"])
    got = {(r.transaction_hash[2], r.log_index): (r.block_timestamp.astimezone(dt.timezone.utc).day, r.topics, r.data) for r in clean.collect()}
    assert got == {("a", 1): (2, ["0xab", None], "0xFF"), ("a", 2): (3, ["0xab", None], "0xFF"), ("c", 1): (4, ["0xab", None], "0xFF")}
    report = {r.d.day: tuple(r)[2:] for r in ingest.delivery_report("logs", raw, clean).collect()}
    assert report == {2: (3, 2, 0, 1), 3: (4, 1, 2, 1), 4: (1, 0, 0, 1)}


def test_ingested_tables(spark, odd):
    """Every row is accounted for, and clean tables come out of a second run as they are."""
    place = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    report = ingest_jobs.run_ingest_raw_tables(spark, odd, place).collect()
    assert {r.table_name for r in report} == set(ingest.KEYS) and sum(r.copies for r in report) > 0
    assert all(r.received == r.quarantined + r.copies + r.kept and r.copies >= 0 for r in report)
    for name, key in ingest.KEYS.items():
        clean = spark.read.parquet(f"{place}/clean/{name}").drop("block_timestamp_date")
        assert clean.count() == sum(r.kept for r in report if r.table_name == name)
        assert clean.exceptAll(ingest.clean_rows(clean, key)).count() == 0
