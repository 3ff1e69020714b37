"""Click pseudonymization, so analysts can track users across sessions without seeing their IDs."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.hashing import derive_hmac_pads, hmac_sha256
from shelfcast.sources.tables import replace_table


def pseudonymize(clicks: DataFrame, secret: str) -> DataFrame:
    """Replace ``user_id`` with ``user_token``, its HMAC-SHA256 keyed by ``secret``.

    Nulls are preserved. The token depends only on the ID and the secret, so it needs no lookup
    table and is stable across runs.
    """
    if not secret:
        raise ValueError(
            "Pseudonyms need a secret; without one anybody could recompute them"
        )
    # Use a single-row DataFrame, not a literal, to keep the key out of query plans and event logs.
    hmac_key = clicks.sparkSession.createDataFrame(
        pa.table({"pads": [derive_hmac_pads(secret.encode())]})
    )
    token = hmac_sha256(col("user_id"), hmac_key.scalar()).alias("user_token")
    return clicks.select(
        *(token if column == "user_id" else column for column in clicks.columns)
    )


def publish_pseudonymous_clicks(clicks: DataFrame, secret: str, path: str) -> DataFrame:
    """Overwrite the pseudonymized click table and return its rows."""
    return replace_table(pseudonymize(clicks, secret), path)
