"""Bank reconciliation and seller balance queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import balances, bank, lump_sums, networks, unreferenced
from tillbook.plans.seller_statements import publish_statements
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import DataFolder


def derive_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid sale's discrepancy: the amount paid minus the expected settlement."""
    data = DataFolder(spark, data_dir)
    return bank.derive_discrepancy(data.ledger, data.payments)


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify mismatches between the ledger and bank payments, in both directions."""
    data = DataFolder(spark, data_dir)
    return bank.find_payment_exceptions(data.ledger, data.payments)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bank payments made within 48 hours."""
    return bank.find_duplicate_payments(DataFolder(spark, data_dir).payments)


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment delay percentiles by seller tier and payment method."""
    data = DataFolder(spark, data_dir)
    return bank.compute_delay_percentiles(data.ledger, data.payments, data.sellers)


def unreferenced_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unreferenced payments to sales by narration, or by seller, amount and date."""
    data = DataFolder(spark, data_dir)
    return unreferenced.trace_payments(data.ledger, data.payments)


def unapplied_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate unreferenced payments to each seller's open sales in FIFO order."""
    data = DataFolder(spark, data_dir)
    return unreferenced.allocate_oldest_first(data.ledger, data.payments)


def lump_sum_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the open sales covered by each unreferenced payment, using each sale at most once."""
    data = DataFolder(spark, data_dir)
    return lump_sums.decompose_lump_sums(data.ledger, data.payments)


def payment_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retry chain of each retried payout and classify it as paid once, never or twice."""
    return networks.build_retry_chains(DataFolder(spark, data_dir).payments)


def linked_seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of sellers linked by shared payee accounts, with their combined risk."""
    data = DataFolder(spark, data_dir)
    return networks.find_linked_seller_groups(data.payments, data.ledger)


def unpaid_payout_ageing(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Compute each seller's outstanding payouts at period end, broken down by age."""
    data = DataFolder(spark, data_dir)
    return balances.compute_unpaid_ageing(data.ledger, data.payments, as_of)


def seller_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each seller's monthly account statements and return the written table."""
    input_paths = DataFolder(spark, data_dir).locations(
        "payout_ledger", "bank_payments"
    )
    return publish_statements(spark, *input_paths, scratch_folder(spark, "statements"))


def payout_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily amount payable to each seller, net of earlier negative payouts."""
    return balances.carry_forward_negative_payouts(DataFolder(spark, data_dir).ledger)


def payout_instructions(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Compute the transfer or recovery needed to clear each seller's balance at period end."""
    data = DataFolder(spark, data_dir)
    return balances.build_payout_instructions(
        data.ledger, data.payments, data.sellers, as_of
    )


def payee_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each seller's payee accounts after the first, with the amount paid into each."""
    return networks.account_changes(DataFolder(spark, data_dir).payments)
