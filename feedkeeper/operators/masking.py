"""Stand-ins for personal values that keep counts and joins right."""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def mask_columns(rows: DataFrame, columns: list[str], secret: str | bytes | None = None) -> DataFrame:
    """Replace each value in the text ``columns`` by a stand-in of 40 hex digits; NULL stays NULL.

    Within a column, equal values have one stand-in and different values
    different ones. A secret gives the same stand-ins in every table, by column
    name; without one, a random secret is drawn. Stand-ins are keyed digests, so
    they can't be found by trying values without the secret.

    The secret travels inside the function that the tasks run, not as part of a
    SQL expression, as Spark writes expressions into its plans and event logs.
    """
    if secret is not None and not secret:
        raise ValueError("an empty secret would let anyone compute the stand-ins")
    key = secrets.token_bytes(32) if secret is None else secret.encode() if isinstance(secret, str) else secret

    def stand_ins(column: str, values: pa.Array) -> pa.Array:
        """Digests of a batch's distinct values, dealt to its rows."""
        coded = values.cast(pa.string()).dictionary_encode()
        start = column.encode() + b"\0"
        digests = [hmac.digest(key, start + v.encode(), "sha256").hex()[:40] for v in coded.dictionary.to_pylist()]
        return pa.array(digests, pa.string()).take(coded.indices)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [stand_ins(name, batch.column(i)) if name in columns else batch.column(i)
                 for i, name in enumerate(batch.schema.names)], names=batch.schema.names)

    return rows.mapInArrow(masked, rows.schema)
