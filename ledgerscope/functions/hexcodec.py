"""Decoding of EVM hex values held as strings.

An address is ``0x`` plus 40 hex digits; a topic is ``0x`` plus one 64-digit word and log
``data`` is ``0x`` plus any number of 64-digit words. An address stored in a word sits in
its last 40 digits. Hex case carries no meaning, so every output is lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_DIGITS = 64
ADDRESS_DIGITS = 40

_HEX_WORD = r"^[0-9a-fA-F]{64}$"
_ADDRESS = r"^0[xX][0-9a-fA-F]{40}$"
_TOPIC = r"^0[xX][0-9a-fA-F]{64}$"


def norm_address(col: Column | str) -> Column:
    """Lower-cased address for comparing and grouping."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def is_address(col: Column) -> Column:
    """True when the value is ``0x`` plus exactly 40 hex digits (either case)."""
    return F.coalesce(col.rlike(_ADDRESS), F.lit(False))


def is_topic(col: Column) -> Column:
    """True when the value is ``0x`` plus exactly 64 hex digits (either case)."""
    return F.coalesce(col.rlike(_TOPIC), F.lit(False))


def _word_to_address(word: Column) -> Column:
    # A word that is not exactly 64 hex digits decodes to NULL.
    return F.when(word.rlike(_HEX_WORD),
                  F.concat(F.lit("0x"), F.lower(F.substring(word, WORD_DIGITS - ADDRESS_DIGITS + 1,
                                                              ADDRESS_DIGITS))))


def topic_address(topics: Column | str, index: int | Column) -> Column:
    """Address held in topic ``index`` (zero-based); NULL when missing or malformed."""
    topics = F.col(topics) if isinstance(topics, str) else topics
    idx = index if isinstance(index, Column) else F.lit(index)
    topic = F.get(topics, idx)
    word = F.when(F.substring(topic, 1, 2).isin("0x", "0X"), F.substring(topic, 3, 1 << 20))
    return _word_to_address(word)


def data_word_address(data: Column | str, word_index: int | Column) -> Column:
    """Address held in data word ``word_index`` (zero-based).

    NULL when the data is too short to hold the whole word or the word is not 64 hex
    digits. The word index may be a column, as when it comes from the protocols table.
    """
    data = F.col(data) if isinstance(data, str) else data
    w = word_index if isinstance(word_index, Column) else F.lit(word_index)
    start = F.lit(3) + w * F.lit(WORD_DIGITS)
    word = F.when((w >= 0) & data.startswith("0x"), F.substring(data, start, F.lit(WORD_DIGITS)))
    return _word_to_address(word)


def topic0(topics: Column | str) -> Column:
    """Lower-cased event signature (first topic); NULL for logs without topics."""
    topics = F.col(topics) if isinstance(topics, str) else topics
    return F.lower(F.get(topics, 0))
