"""A copy of the history that analysts may have: no credentials, names or contact data."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from custpulse.functions.text import trim_key
from custpulse.session import run_folder
from custpulse.sources.tables import read_table
from custpulse.sources.versions import replace_table

#: What is handed on as stored; every other column stays behind.
SHARED_COLUMNS = ["amount", "activity_day", "event_ts", "page_url", "user_agent", "nationality",
                  "user_gender", "user_state"]
NO_CUSTOMER = "NA"


def customer_code(username: str | Column, secret: str) -> Column:
    """A stable code for the username without spaces around it: HMAC-SHA256 in hex.

    Without ``secret`` nobody can work out the code of a username. Missing and blank names, and
    the stored 'NA', all have the code 'NA'. The secret travels inside the function sent to
    the tasks: as an argument of a SQL function it would show in plans and event logs."""
    key = secret.encode("utf-8")

    def code(name: str | None) -> str:
        if not name or name == NO_CUSTOMER:
            return NO_CUSTOMER
        return hmac.new(key, name.encode("utf-8"), hashlib.sha256).hexdigest()

    @F.pandas_udf("string")
    def customer_codes(names: pd.Series) -> pd.Series:
        place, once = pd.factorize(names, use_na_sentinel=False)
        return pd.Series([code(None if pd.isna(n) else n) for n in once], dtype=object).take(place).reset_index(drop=True)

    return customer_codes(trim_key(username))


def shareable_rows(history: DataFrame, secret: str) -> DataFrame:
    """Each row of ``history`` with its customer's code and the columns fit for sharing."""
    return history.select("id", customer_code("username", secret).alias("customer_code"), *SHARED_COLUMNS)


def share_history(history: DataFrame, table: str, secret: str | None = None) -> DataFrame:
    """Write the shareable copy as the versioned table ``table`` and return it.

    The same ``secret`` gives the same codes in every run. Without one, a new random secret is
    used and forgotten, so the codes hold within this copy only."""
    return replace_table(shareable_rows(history, secrets.token_hex(32) if secret is None else secret), table)


# ---------------------------------------------------------------- registered jobs

def history_shareable_copy(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The stored history for analysts, with a code in place of each customer's username."""
    return share_history(read_table(spark, data_dir, "cust_history"), run_folder(spark, "shared-history"), secret)
