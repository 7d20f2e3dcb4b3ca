"""Contract generation and analysis of system performance against contract terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from sunledger.functions.clock import (
    date_of,
    day_of_month_bitmask,
    month_start,
    timestamp_ntz_literal,
    year_and_month,
)
from sunledger.functions.numeric import coalesce_zero
from sunledger.functions.readings import (
    is_offline,
    is_online,
    nominal_kwh,
    reading_date,
)
from sunledger.functions.verdicts import energy_status, uptime_status
from sunledger.policy import (
    AT_RISK,
    BREACH,
    COMPLIANT,
    DEFAULT_POLICY,
    DEFAULT_TERMS,
    CompliancePolicy,
    StandardTerms,
)
from sunledger.schemas import MONTH_KEY
from sunledger.scratch import checkpoint

# Available uptime SLA tiers, in percent.
OFFERED_SLA_PERCENTS = (95, 96, 97, 98, 99)


def standard_contracts(
    systems: DataFrame, terms: StandardTerms = DEFAULT_TERMS
) -> DataFrame:
    """Generate a contract per system. Capacity sets the energy minimum, and large systems get shorter time limits."""

    def select_hours_by_capacity(large_hrs: int, small_hrs: int) -> Column:
        return (
            when(col("dc_capacity_kw") > terms.large_above_kw, large_hrs)
            .otherwise(small_hrs)
            .cast("long")
        )

    return systems.select(
        concat(lit(terms.id_prefix), col("system_id").cast("string")).alias(
            "contract_id"
        ),
        "system_id",
        timestamp_ntz_literal(terms.effective_date).alias("effective_date"),
        timestamp_ntz_literal(terms.expiry_date).alias("expiry_date"),
        lit(float(terms.uptime_sla)).alias("uptime_sla_pct"),
        (col("dc_capacity_kw") * terms.monthly_kwh_per_kw).alias("min_monthly_kwh"),
        select_hours_by_capacity(
            terms.large_response_hrs, terms.small_response_hrs
        ).alias("response_time_hrs"),
        select_hours_by_capacity(
            terms.large_resolution_hrs, terms.small_resolution_hrs
        ).alias("resolution_time_hrs"),
    )


def contract_coverage(readings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count the contract days with readings in each month under contract, including months with none.

    Only days within the date range of the whole fleet's readings count. Each month's reporting days are
    encoded as a bitmask, so partial aggregation shuffles just one row per system and month.
    """
    day = date_of("measured_on")
    monthly_bitmasks = checkpoint(
        readings.groupBy("system_id", month_start(day).alias("period")).agg(
            bit_or(day_of_month_bitmask(day)).alias("day_bits"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    fleet_date_range = monthly_bitmasks.agg(
        struct(F.min("first_day").alias("start"), F.max("last_day").alias("end"))
    ).scalar()
    contract_months = (
        contracts.withColumn("span", fleet_date_range)
        .where(col("span.start").isNotNull())
        .select(
            "system_id",
            greatest(date_of("effective_date"), "span.start").alias("start"),
            least(date_of("expiry_date"), "span.end").alias("end"),
        )
        .where(col("start") <= col("end"))
        .withColumn(
            "period",
            explode(sequence(month_start("start"), "end", expr("INTERVAL 1 MONTH"))),
        )
    )
    first_day = greatest("start", "period")
    last_day = least("end", F.last_day("period"))
    contract_days_mask = day_of_month_bitmask(last_day) * 2 - day_of_month_bitmask(
        first_day
    )
    return (
        contract_months.join(monthly_bitmasks, ["system_id", "period"], "left")
        .select(
            "system_id",
            *year_and_month("period"),
            (date_diff(last_day, first_day) + 1).alias("contract_days"),
            bit_count(coalesce_zero("day_bits").bitwiseAND(contract_days_mask)).alias(
                "reporting_days"
            ),
        )
        .withColumn("coverage", col("reporting_days") / col("contract_days"))
    )


def rolling_uptime(
    readings: DataFrame,
    contracts: DataFrame,
    days: int = 30,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute uptime over the trailing ``days`` calendar days for each date with readings, using the monthly status rules."""
    daily = readings.groupBy("system_id", reading_date()).agg(
        count("*").alias("readings"), count_if(is_online()).alias("online")
    )
    trailing_window = (
        Window.partitionBy("system_id")
        .orderBy(unix_date("reading_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling = daily.select(
        "system_id",
        "reading_date",
        count("*").over(trailing_window).cast("int").alias("window_days"),
        F.sum("readings").over(trailing_window).alias("window_readings"),
        (
            F.sum("online").over(trailing_window)
            / F.sum("readings").over(trailing_window)
        ).alias("uptime_pct"),
    )
    status = uptime_status(col("uptime_pct"), col("uptime_sla_pct"), policy)
    return rolling.join(contracts, "system_id").select(
        *rolling.columns, status.alias("uptime_status")
    )


def sla_what_if(
    monthly: DataFrame,
    sla_percents: Sequence[int] = OFFERED_SLA_PERCENTS,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count each system's months by the uptime status they would have had under each SLA tier."""
    status = uptime_status(col("uptime_pct"), col("sla_percent") / 100, policy)
    return (
        monthly.withColumn("sla_percent", explode(lit(list(sla_percents))))
        .groupBy("system_id", "sla_percent")
        .agg(
            *[
                count_if(status == s).cast("int").alias(f"{s.lower()}_months")
                for s in (BREACH, AT_RISK, COMPLIANT)
            ]
        )
    )


def month_outlook(
    readings: DataFrame, contracts: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Project month-end energy and uptime from month-to-date values for each date with readings.

    ``projected_uptime_pct`` assumes the system stays online for the rest of the month and keeps the same daily
    reading rate; ``projected_uptime_breach`` flags when even that misses the SLA. Neither is a strict bound,
    since a logger's reporting rate may change. A system's first month starts at its first reading.
    """
    daily = readings.groupBy("system_id", reading_date()).agg(
        count("*").alias("readings"),
        count_if(is_offline()).alias("offline"),
        F.sum(nominal_kwh(policy=policy)).alias("kwh"),
    )
    mtd_window = Window.partitionBy("system_id", month_start("reading_date")).orderBy(
        "reading_date"
    )
    first_date = greatest(
        month_start("reading_date"),
        F.min("reading_date").over(Window.partitionBy("system_id")),
    )
    days_elapsed = date_diff("reading_date", first_date) + 1
    days_in_month = date_diff(F.last_day("reading_date"), first_date) + 1
    mtd_energy = F.sum("kwh").over(mtd_window)
    projected_energy = mtd_energy * days_in_month / days_elapsed
    scaled_readings = F.sum("readings").over(mtd_window) * days_in_month
    projected_uptime = (
        scaled_readings - F.sum("offline").over(mtd_window) * days_elapsed
    ) / scaled_readings
    return daily.join(contracts, "system_id").select(
        "system_id",
        "reading_date",
        mtd_energy.alias("energy_to_date_kwh"),
        projected_energy.alias("projected_kwh"),
        energy_status(projected_energy, col("min_monthly_kwh"), policy).alias(
            "projected_energy_status"
        ),
        projected_uptime.alias("projected_uptime_pct"),
        (projected_uptime < col("uptime_sla_pct")).alias("projected_uptime_breach"),
    )


def energy_verdict_recheck(
    energy: DataFrame, contracts: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``time_weighted_energy`` months whose status changes when power is integrated over actual time.

    The report's fixed 15-minute interval understates an hourly logger's energy by 4x and overstates a five-minute
    logger's by 3x, so these are the statuses that a customer or the service company could dispute.
    """
    min_kwh = col("min_monthly_kwh")
    return (
        energy.join(contracts, "system_id")
        .select(
            *MONTH_KEY,
            min_kwh.alias("energy_expected_kwh"),
            "nominal_kwh",
            "integrated_kwh",
            energy_status(col("nominal_kwh"), min_kwh, policy).alias("reported_status"),
            energy_status(col("integrated_kwh"), min_kwh, policy).alias(
                "integrated_status"
            ),
        )
        .where(col("reported_status") != col("integrated_status"))
    )
