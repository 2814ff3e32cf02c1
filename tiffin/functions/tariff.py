"""Business rules for courier payout tiers and company fees."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, when

# Day of the month on which couriers are paid for the previous month.
PAY_DAY_OF_MONTH = 10


@dataclass(frozen=True)
class PayoutTier:
    """Payout terms for couriers with an average rating under ``below`` (None for the top tier)."""

    below: Decimal | None
    percent: int
    minimum: Decimal

    def pay(self, amount: Column) -> Column:
        """Return the tier's percentage of ``amount`` or its minimum if greater, unrounded."""
        return greatest(amount * (Decimal(self.percent) / 100), lit(self.minimum))


@dataclass(frozen=True)
class Tariff:
    """Payout tiers, in ascending rating order, and the company's fees."""

    # Current tiers: exclusive upper rating bound, percentage of the order value, minimum pay.
    tiers: tuple[PayoutTier, ...] = (
        PayoutTier(Decimal("4"), 5, Decimal("100")),
        PayoutTier(Decimal("4.5"), 7, Decimal("150")),
        PayoutTier(Decimal("4.9"), 8, Decimal("175")),
        PayoutTier(None, 10, Decimal("200")),
    )
    order_fee: Decimal = Decimal("0.25")
    tip_fee: Decimal = Decimal("0.05")

    def by_tier(
        self, rate_sum: str, rate_count: str, value_fn: Callable[[PayoutTier], Column]
    ) -> Column:
        """Return ``value_fn(tier)`` for the tier matching the average ``rate_sum / rate_count``.

        The comparison multiplies instead of dividing, so rounding cannot push an average across a
        tier boundary.
        """
        *bounded_tiers, top_tier = self.tiers
        case_expr = value_fn(top_tier)
        for tier in reversed(bounded_tiers):
            is_below = expr(f"{rate_sum} < {rate_count} * {tier.below:f}BD")
            case_expr = when(is_below, value_fn(tier)).otherwise(case_expr)
        return case_expr

    def percent(self, rate_sum: str, rate_count: str) -> Column:
        """Return the payout percentage for the average rating."""
        return self.by_tier(rate_sum, rate_count, lambda tier: lit(tier.percent))

    def pay(self, amount: Column, rate_sum: str, rate_count: str) -> Column:
        """Return the unrounded pay for ``amount`` at the tier matching the average rating."""
        return self.by_tier(rate_sum, rate_count, lambda tier: tier.pay(amount))

    def processing_fee(self, total: Column) -> Column:
        """Return the company's fee on an order total, unrounded."""
        return total * self.order_fee

    def courier_reward(self, pay: Column, tips: Column) -> Column:
        """Return pay plus tips net of the payment fee on tips, unrounded."""
        return pay + tips * (1 - self.tip_fee)

    def restaurant_reward(self, total: Column, bonus_payment: Column) -> Column:
        """Return the order total net of the company's fee and bonus payments, unrounded."""
        return total * (1 - self.order_fee) - bonus_payment


STANDARD_TARIFF = Tariff()
