"""Singapore's vehicle taxes and rebates.

OMV is a car's assessed import value, and ARF is a tiered registration fee based on it. COE is the ten-year
ownership certificate. PARF is the share of ARF refunded when a car is deregistered before age ten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COE_YEARS = 10
COE_MONTHS = 12 * COE_YEARS
SHORT_RENEWAL_YEARS = 5
SMALL_ENGINE_BELOW_CC = 1600

# ARF: the minimum fee and (OMV threshold, rate) pairs. Rates are cumulative across all thresholds exceeded.
ARF_MINIMUM = 20_000.0
ARF_TIERS = ((20_000, 1.4), (50_000, 1.8))

# PARF: the maximum share of ARF refunded, the age up to which it applies, and its annual reduction after that.
PARF_FULL_SHARE = 0.75
PARF_FULL_UP_TO_AGE = 4
PARF_YEARLY_DROP = 0.05


@dataclass(frozen=True)
class RoadTaxSchedule:
    """Annual road tax rates. Each tier is (exclusive lower bound in cc, base tax, tax per additional cc)."""

    least_base: float = 400.0
    tiers: tuple[tuple[float, float, float], ...] = (
        (600, 400, 0.25),
        (1000, 500, 0.75),
        (1600, 950, 1.5),
        (3000, 3050, 2.0),
    )
    factor: float = 0.782
    surcharge_after_age: int = 10
    yearly_surcharge: float = 0.1


def road_tax(
    engine_cap: Column, age: Column, schedule: RoadTaxSchedule = RoadTaxSchedule()
) -> Column:
    """Compute road tax from engine size and age. A null engine size gives 0, and a null age adds no surcharge."""
    base = F.nvl2(engine_cap, F.lit(schedule.least_base), F.lit(0.0))
    for threshold_cc, tier_base, rate_per_cc in sorted(schedule.tiers):
        base = F.when(
            engine_cap > threshold_cc,
            tier_base + rate_per_cc * (engine_cap - threshold_cc),
        ).otherwise(base)
    surcharge_years = F.greatest(age - schedule.surcharge_after_age, F.lit(0))
    return schedule.factor * base * (1 + schedule.yearly_surcharge * surcharge_years)


def arf_from_omv(
    omv: Column,
    tiers: tuple[tuple[float, float], ...] = ARF_TIERS,
    minimum: float = ARF_MINIMUM,
) -> Column:
    """Compute the registration fee from the OMV, or null if the OMV is null."""
    fee = sum(
        (rate * F.greatest(omv - threshold, F.lit(0)) for threshold, rate in tiers),
        F.lit(minimum),
    )
    return F.when(F.isnotnull(omv), fee)


def parf_rebate(arf: Column, age: Column, forfeited: Column) -> Column:
    """Compute the refundable part of ARF at ``age`` years; 0 if ``forfeited`` or aged ten or more."""
    share = F.when(age <= PARF_FULL_UP_TO_AGE, PARF_FULL_SHARE).otherwise(
        PARF_FULL_SHARE - PARF_YEARLY_DROP * (age - PARF_FULL_UP_TO_AGE)
    )
    return F.when(forfeited | (age >= COE_YEARS), 0.0).otherwise(share * arf)


def coe_rebate(coe: Column, months_left: Column, term_months: Column) -> Column:
    """Prorate the COE price by its remaining term. The result is negative after expiry."""
    return coe * months_left / term_months


def coe_category(engine_cap: Column) -> Column:
    """Return the COE bidding category. A null engine size is treated as large."""
    return F.when(engine_cap < SMALL_ENGINE_BELOW_CC, "CAT_A").otherwise("CAT_B")


def premium_key(day: Column, engine_cap: Column) -> Column:
    """The key of a month's premium, such as ``Mar-2012-CAT_A``; null for a null day."""
    return F.concat(
        F.monthname(day),
        F.lit("-"),
        F.year(day).cast("string"),
        F.lit("-"),
        coe_category(engine_cap),
    )


def premium_paid(premium: Column, short_renewal: Column) -> Column:
    """Return the COE cost: half the month's premium for a five-year renewal, otherwise the full premium."""
    return F.when(short_renewal, premium / 2).otherwise(premium)


def whole_dollars(amount: Column) -> Column:
    """Truncate toward zero, rounding to four decimals first so that 29834.999999999996 becomes 29835."""
    return F.round(amount, 4).cast("long")


def nearest_dollar(amount: Column) -> Column:
    """Round to the nearest dollar using half-even rounding."""
    return F.rint(amount).cast("long")
