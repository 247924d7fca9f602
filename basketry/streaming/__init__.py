"""Incremental versions of the batch jobs, on Structured Streaming.

Each ``run_*_stream`` processes every log file that has arrived in a source
folder and stops; run it again later and it resumes from its checkpoint.
The ``current_*`` readers give the table the stream keeps up to date.
"""

from basketry.streaming.affinity import (
    current_profiles,
    current_scores,
    run_profile_stream,
    run_score_stream,
)
from basketry.streaming.expiry import (
    current_expiring_campaign,
    current_open_carts,
    run_expiring_recovery_stream,
)
from basketry.streaming.favourites import current_favourites, run_favourites_stream
from basketry.streaming.pairs import current_pair_counts, run_pair_stream
from basketry.streaming.recovery import (
    current_abandonments,
    current_campaign,
    run_recovery_stream,
)

__all__ = [
    "current_abandonments", "current_campaign", "current_expiring_campaign", "current_favourites",
    "current_open_carts", "current_pair_counts", "current_profiles", "current_scores",
    "run_expiring_recovery_stream", "run_favourites_stream", "run_pair_stream", "run_profile_stream", "run_recovery_stream", "run_score_stream",
]
