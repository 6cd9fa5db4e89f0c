"""Stateful tracking of cohort membership: each user's monthly post counts and the countries they have posted in."""

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# State is keyed by hash bucket, because the overhead of a Python call far exceeds the work for one user.
# The bucket count must not change when resuming from a checkpoint.
USER_GROUPS = 4096
# JSON mapping each user in the bucket to their cohort countries and monthly post counts.
STATE_SCHEMA = "users string"
INCREMENT_SCHEMA = "country string, month int, posts bigint"


def compute_cohort_increments(posts: DataFrame) -> DataFrame:
    """Compute (country, month_end, posts) cohort increments from a stream of (user_id, country, month_end).

    New posts count towards all of their author's cohorts, and earlier posts towards newly joined cohorts. Map-side
    pre-aggregation limits skew: a user contributes one shuffled row per (month, country) in each Arrow batch.
    """
    month = F.unix_date("month_end").cast("string").alias("month")
    user_posts = posts.where(F.isnotnull("user_id")).select("user_id", "country", month)
    partial_counts = user_posts.mapInArrow(
        _pre_aggregate_batches,
        "user_id string, country string, month string, count_all bigint",
    )
    grouped = partial_counts.withColumn(
        "user_group", F.pmod(F.xxhash64("user_id"), USER_GROUPS)
    ).groupBy("user_group")
    increments = grouped.applyInPandasWithState(
        _update_cohort_state,
        INCREMENT_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return increments.select(
        "country", F.date_from_unix_date("month").alias("month_end"), "posts"
    )


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            [([], "count_all")]
        ).to_batches()


def _update_cohort_state(
    group: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    user_states = json.loads(state.get[0]) if state.exists else {}
    increments = Counter()
    for pdf in arrivals:
        for user_id, country, month, count, _ in pdf.to_numpy().tolist():
            countries, monthly_counts = user_states.setdefault(user_id, ([], {}))
            if isinstance(country, str) and country not in countries:
                countries.append(country)
                increments.update(
                    {
                        (country, stored_month): total
                        for stored_month, total in monthly_counts.items()
                    }
                )
            if isinstance(month, str):
                monthly_counts[month] = monthly_counts.get(month, 0) + int(count)
                for cohort_country in countries:
                    increments[cohort_country, month] += int(count)
    state.update((json.dumps(user_states, separators=(",", ":")),))
    if increments:
        pdf = [
            (country, int(month), post_count)
            for (country, month), post_count in increments.items()
        ]
        yield pd.DataFrame(pdf, columns=["country", "month", "posts"])
