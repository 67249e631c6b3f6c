"""Reference SQL for the output of the :mod:`.profiles` job after all input is processed."""

from reelkin.plans.personal_sql import USER_PROFILES

STREAM_USER_PROFILES = f"SELECT user_id, term, weight FROM ({USER_PROFILES})"
