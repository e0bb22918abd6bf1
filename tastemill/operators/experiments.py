"""A/B testing of two artist rankings: arm assignment, per-listener metrics and significance tests."""

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.functions.scores import double_literal

CONTROL, TREATMENT = "control", "treatment"
RETURN_AFTER_DAYS = 7

# The 97.5th percentile of the normal distribution, for two-sided 95% confidence intervals.
CRITICAL_Z = 1.959963984540054


def assign_arm(listener_col: str, experiment_id: int) -> str:
    """Return a SQL expression for a listener's arm, stable within an experiment and independent across experiments."""
    return f"IF(pmod(xxhash64({listener_col}, {experiment_id}), 2) = 0, '{CONTROL}', '{TREATMENT}')"


def compute_listener_outcomes(
    events: DataFrame, return_after_days: int = RETURN_AFTER_DAYS
) -> DataFrame:
    """Compute metrics for each listener with an impression. Events may be duplicated or out of order.

    An impression is an artist shown in a session. Actions at or after it in the same session are attributed to it.

    - ``acceptance``: the fraction of impressions that were clicked, played or liked;
    - ``skip_rate``: the fraction of played or skipped impressions that were skipped; null if there are none;
    - ``engagement``: the mean number of artists played per session, whether recommended or not;
    - ``retention``: 1 if the listener was active ``return_after_days`` or more after their first impression.

    Events are aggregated by session before listener, which spreads very active accounts across tasks to avoid skew.
    """
    valid_events = events.filter(
        "listener_id IS NOT NULL AND session_id IS NOT NULL AND action IS NOT NULL"
    )
    artist_activity = aggregate_by(
        valid_events,
        ["listener_id", "session_id", "artist_id"],
        served_at="min(IF(action = 'served' AND artist_id IS NOT NULL, logged_at, NULL))",
        accepted_at="max(IF(action IN ('click', 'play', 'like'), logged_at, NULL))",
        played_at="max(IF(action = 'play' AND artist_id IS NOT NULL, logged_at, NULL))",
        skipped_at="max(IF(action = 'skip', logged_at, NULL))",
        seen_at="max(logged_at)",
    )
    session_metrics = aggregate_by(
        artist_activity,
        ["listener_id", "session_id"],
        n_served="count(served_at)",
        n_accepted="count_if(accepted_at >= served_at)",
        n_started="count_if(greatest(played_at, skipped_at) >= served_at)",
        n_skipped="count_if(skipped_at >= served_at)",
        n_played="count(played_at)",
        first_served="min(served_at)",
        last_seen="max(seen_at)",
    )
    listener_metrics = aggregate_by(
        session_metrics,
        ["listener_id"],
        acceptance="try_divide(sum(n_accepted), sum(n_served))",
        skip_rate="try_divide(sum(n_skipped), sum(n_started))",
        engagement="avg(n_played)",
        retention=f"DOUBLE(max(last_seen) >= min(first_served) + INTERVAL {return_after_days} DAYS)",
    )
    return listener_metrics.filter("acceptance IS NOT NULL")


def compare_arms(assignments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return both arms' means and the 95% confidence interval of their difference for each metric in ``outcomes``.

    The unit of randomisation is the listener, not the session or artist, so each listener counts once regardless of
    activity. Listeners assigned to neither arm in ``assignments`` are excluded.
    """
    metric_cols = outcomes.drop("listener_id").columns
    assigned_outcomes = assignments.filter(f"arm IN ('{CONTROL}', '{TREATMENT}')").join(
        outcomes, "listener_id"
    )
    control, treatment = (
        f"IF(arm = '{arm}', value, NULL)" for arm in (CONTROL, TREATMENT)
    )
    arm_stats = aggregate_by(
        assigned_outcomes.unpivot("arm", metric_cols, "metric", "value"),
        ["metric"],
        n_control=f"count({control})",
        n_treatment=f"count({treatment})",
        control_mean=f"avg({control})",
        treatment_mean=f"avg({treatment})",
        difference=f"avg({treatment}) - avg({control})",
        std_error=f"sqrt({' + '.join(f'try_divide(var_samp({arm}), count({arm}))' for arm in (control, treatment))})",
    )
    margin_of_error = f"{double_literal(CRITICAL_Z)} * std_error"
    return with_sql_columns(
        arm_stats,
        ci_low=f"difference - {margin_of_error}",
        ci_high=f"difference + {margin_of_error}",
        significant=f"abs(difference) > {margin_of_error}",
    )
