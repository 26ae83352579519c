"""Domain-neutral DataFrame operators."""

from millrace.operators.intervals import lookup_intervals
from millrace.operators.joins import bounded_broadcast
from millrace.operators.quality import reject_counts
from millrace.operators.ranking import top_k, top_k_per_group
from millrace.operators.running import cumulative_distinct, first_seen, running_sum
from millrace.operators.slots import assign_time_slots, filter_day, slot_label

__all__ = [
    "assign_time_slots",
    "bounded_broadcast",
    "cumulative_distinct",
    "filter_day",
    "first_seen",
    "lookup_intervals",
    "reject_counts",
    "running_sum",
    "slot_label",
    "top_k",
    "top_k_per_group",
]
