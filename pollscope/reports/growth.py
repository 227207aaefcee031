"""Growth and churn reports: signups, withdrawals, participation and spending over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pollscope.functions import alias_columns
from pollscope.functions.numbers import correlation, percentage
from pollscope.functions.times import to_day, format_month, month_start
from pollscope.operators.joins import union_all
from pollscope.sources import Exports


def _monthly_counts(**logs: DataFrame) -> DataFrame:
    """Count rows per ``month``, with one column named after each log. Months with no rows in any log are omitted."""
    events = union_all(
        df.selectExpr("created_at", f"'{name}' AS log") for name, df in logs.items()
    )
    counts = alias_columns(**{name: f"count_if(log = '{name}')" for name in logs})
    return events.groupBy(month_start("created_at").alias("month")).agg(*counts)


def _votes_and_headcount(exports: Exports) -> DataFrame:
    votes, users, _ = exports.tables(
        "vote_records", "app_users", "account_logs"
    ).values()
    monthly_counts = _monthly_counts(
        vote_count=votes, signups=users, withdrawals=exports.log("withdrawal")
    )
    headcount = F.sum(expr("signups - withdrawals")).over(Window.orderBy("month"))
    return monthly_counts.withColumn("headcount", headcount).filter("vote_count > 0")


def _monthly_spending(exports: Exports) -> DataFrame:
    debits = exports["point_history"].filter("delta_point < 0")
    totals = alias_columns(use_count="count(*)", total_used_points="sum(delta_point)")
    return debits.groupBy(month_start("created_at").alias("month")).agg(*totals)


def monthly_vote_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly votes as a percentage of headcount (cumulative signups minus cumulative withdrawals)."""
    return (
        _votes_and_headcount(Exports(spark, source_dir))
        .orderBy("month")
        .select(
            format_month("month").alias("year_month"),
            "vote_count",
            "headcount",
            percentage("vote_count", "headcount", 2).alias("vote_ratio"),
        )
    )


def monthly_point_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of point debits and the total points spent per month."""
    spending = _monthly_spending(Exports(spark, source_dir)).orderBy("month")
    return spending.select(
        format_month("month").alias("year_month"), "use_count", "total_used_points"
    )


def vote_ratio_point_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correlation between the monthly vote ratio and monthly point spending."""
    exports = Exports(spark, source_dir)
    monthly_metrics = (
        _votes_and_headcount(exports)
        .filter("headcount > 0")
        .join(_monthly_spending(exports), "month")
    )
    ratio = percentage("vote_count", "headcount")
    measures = alias_columns(
        use_count=correlation(ratio, "use_count"),
        points_used=correlation(ratio, "-total_used_points"),
    )
    stats = monthly_metrics.agg(expr("count(*) AS n"), *measures)
    return stats.unpivot("n", None, "measure", "correlation").select(
        "measure", "n", "correlation"
    )


def monthly_signups_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare signups with withdrawals in each month that had signups, and flag months with a net loss of users."""
    exports = Exports(spark, source_dir)
    monthly_counts = _monthly_counts(
        signup_count=exports["app_users"], withdrawals=exports.log("withdrawal")
    )
    return (
        monthly_counts.filter("signup_count > 0")
        .orderBy("month")
        .select(
            format_month("month").alias("year_month"),
            "signup_count",
            *alias_columns(
                withdrawal_count="nullif(withdrawals, 0)",
                is_shrinking="withdrawals > signup_count",
            ),
        )
    )


def daily_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new accounts per day, to show the launch spike and subsequent decline."""
    users = Exports(spark, source_dir)["app_users"]
    daily_counts = users.groupBy(to_day("created_at").alias("signup_date")).agg(
        *alias_columns(signup_count="count(*)")
    )
    return daily_counts.orderBy("signup_date")


def withdrawal_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count withdrawals by reason. The percentage denominator includes withdrawals with a null reason."""
    withdrawals = Exports(spark, source_dir).log("withdrawal")
    total_withdrawals = withdrawals.selectExpr("count(*)").scalar()
    reasons = (
        withdrawals.filter("reason IS NOT NULL")
        .groupBy("reason")
        .agg(*alias_columns(withdrawal_count="count(*)"))
    )
    return reasons.withColumn(
        "percentage", percentage("withdrawal_count", total_withdrawals, 3)
    )


def participation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the overall percentages of users who ever voted, were ever chosen, or withdrew."""
    exports = Exports(spark, source_dir)
    users, votes, _ = exports.tables(
        "app_users", "vote_records", "account_logs"
    ).values()
    roles = votes.selectExpr(
        "stack(2, 'voter', user_id, 'chosen', chosen_user_id) AS (fact, user)"
    )
    facts = union_all(
        [
            users.selectExpr("'account' AS fact", "ban_status"),
            roles.filter("user IS NOT NULL").distinct(),
            exports.log("withdrawal").selectExpr("'withdrawal' AS fact"),
        ]
    )
    fact_types = ("voter", "chosen", "withdrawal")
    counts = facts.selectExpr(
        "count_if(fact = 'account') AS user_count",
        "count_if(ban_status = 'W') AS withdrawn_accounts",
        *[f"count_if(fact = '{fact}') AS {fact}_count" for fact in fact_types],
    )
    return counts.withColumns(
        {
            f"{fact}_pct": percentage(f"{fact}_count", "user_count", 3)
            for fact in fact_types
        }
    )
