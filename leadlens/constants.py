"""Fixed business values shared by the jobs."""

from __future__ import annotations

# Business time zone of the marketplace; warehouse copies are UTC.
ZONE = "Australia/Sydney"

# Test traffic: affiliate ids and lender ids excluded from most reports.
TEST_AFFILIATES = (13, 144, 145, 162)
TEST_LENDERS = (22, 24)

# Ping status codes and the statuses that count as "reached" (sent to the lender).
STATUS_FILTER_FAILED = 0
STATUS_SOLD = 1
STATUS_DECLINE = 2
STATUS_ERROR = 3
STATUS_IGNORED = 4
REACHED_STATUSES = (1, 2, 3)

# Stage seed of the funnel: (stage_id, label, funnel_order, in_funnel), by stage id.
STAGE_SEED = (
    (1, "Received", 10, True),
    (2, "Landed", 20, True),
    (3, "AcceptedTC", 30, True),
    (4, "RequireBankStatement", 40, True),
    (5, "BankLinkLanded", 50, True),
    (6, "BankUploadLanded", 50, True),
    (7, "BankStatementExtracted", 60, True),
    (8, "BeginSell", 70, True),
    (9, "SellCompleted", 80, True),
    (10, "Offer", 90, True),
    (11, "OfferAccepted", 100, False),
    (12, "Interstitial", 85, True),
    (13, "Decline", 90, True),
    (14, "DuplicateBankstatement", None, False),
    (15, "RefreshBankStatement", None, False),
    (16, "BankstatementRetry", None, False),
    (17, "NoPrimaryIncomeSource", None, False),
)

# Report kinds collected every business day.
DAILY_KINDS = ("tiers", "affiliates", "internal_affiliates", "lender_results",
               "quality", "quality_affiliates", "quality_tiers")

# Affiliate report kind -> population.
AFFILIATE_REPORT_SOURCES = {"affiliates": "external", "internal_affiliates": "internal"}

# Mapping types an analyst may assign to a lender tier.
LENDER_TYPES = ("direct", "network", "product", "other")

# Personal columns that never leave a governed read of the warehouse sources.
PERSONAL_COLUMNS = ("first_name", "last_name", "email", "mobile_number", "date_of_birth",
                    "employer_name", "move_in_date")
