"""Business definitions shared by the reports, as SQL expressions over staged flights."""

from starmill.plans.fact.rows import COMPLETED, LATE_MINUTES

ARRIVED = f"{COMPLETED} AND arrival_delay IS NOT NULL"
ARRIVED_LATE = f"{COMPLETED} AND arrival_delay >= {LATE_MINUTES}"

# Label for the rolled-up attribute in a subtotal row.
ALL = "ALL"
