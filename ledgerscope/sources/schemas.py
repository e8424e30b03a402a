"""Declared schemas of the chain tables the jobs read.

Reading with a declared schema skips inference, fixes the types every job relies on and
lets Parquet prune every column a job does not select.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _TS, _D = T.StringType(), T.LongType(), T.TimestampType(), T.DoubleType()
_WEI = T.DecimalType(38, 0)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHAIN_TRANSACTIONS = _struct(
    ("hash", _S), ("nonce", _L), ("block_timestamp", _TS), ("block_number", _L),
    ("from_address", _S), ("to_address", _S), ("value", _WEI), ("gas", _L),
    ("gas_price", _L), ("input", _S), ("receipt_status", _L))

TRACES = _struct(
    ("trace_id", _S), ("transaction_hash", _S), ("block_timestamp", _TS), ("block_number", _L),
    ("from_address", _S), ("to_address", _S), ("value", _WEI), ("call_type", _S),
    ("trace_type", _S), ("trace_address", _S), ("status", _L))

LOGS = _struct(
    ("log_index", _L), ("transaction_hash", _S), ("address", _S), ("data", _S),
    ("topics", T.ArrayType(_S)), ("block_timestamp", _TS), ("block_number", _L))

TOKEN_TRANSFERS = _struct(
    ("token_address", _S), ("from_address", _S), ("to_address", _S), ("value", _S),
    ("transaction_hash", _S), ("log_index", _L), ("block_timestamp", _TS), ("block_number", _L))

LP_EVENTS = _struct(
    ("pool_address", _S), ("event_name", _S), ("block_timestamp", _TS), ("tx_hash", _S),
    ("token0", _S), ("token1", _S), ("liq", _D), ("amount0", _D), ("amount1", _D))

CONTRACT_EMBEDDING = _struct(("address", _S), ("embed", T.ArrayType(_D)))

TOKEN_EXPLANATIONS = _struct(
    ("token_address", _S), ("explanation", _S), ("generated_at", _TS))

PROTOCOLS = _struct(
    ("version", _S), ("factory", _S), ("created_topic", _S), ("pool_word", T.IntegerType()),
    ("swap_topic", _S))

SCHEMAS: dict[str, T.StructType] = {
    "chain_transactions": CHAIN_TRANSACTIONS,
    "traces": TRACES,
    "logs": LOGS,
    "token_transfers": TOKEN_TRANSFERS,
    "lp_events": LP_EVENTS,
    "contract_embedding": CONTRACT_EMBEDDING,
    "token_explanations": TOKEN_EXPLANATIONS,
    "protocols": PROTOCOLS,
}
