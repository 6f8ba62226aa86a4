"""Business constants and reporting conventions."""

from datetime import date

# Reference date for age, tenure and recency. Not a filter: later orders have a negative recency.
AS_OF = date(2026, 6, 30)

# Sales channels, ordered by channel ID.
CHANNELS = ("Website", "Mobile App", "Marketplace", "Social Commerce")

# Order statuses, which are matched exactly. Only delivered orders count toward revenue.
DELIVERED = "Delivered"
RETURNED = "Returned"
CANCELLED = "Cancelled"
ORDER_STATUSES = (DELIVERED, RETURNED, CANCELLED)

# Inclusive recency, frequency and monetary score ranges for each RFM segment.
# Scores range from 1 (worst) to 4 (best). Buyers are assigned to the first matching segment.
LOW, HIGH, ANY = (1, 2), (3, 4), (1, 4)
RFM_SEGMENTS = {
    "Champions": (HIGH, HIGH, HIGH),
    "Loyal Customers": (ANY, HIGH, HIGH),
    "New / Promising": (HIGH, LOW, ANY),
    "At Risk": (LOW, HIGH, ANY),
    "Needs Attention": (ANY, ANY, ANY),
}
NO_PURCHASES = "No Purchases Yet"

# October and November.
FESTIVE_MONTHS = (10, 11)

# Shown on the dashboard.
COMPANY = "Shop"
CURRENCY = "₹"

# Labels for missing attributes and grand totals.
UNKNOWN = "Unknown"
ALL = "All"
