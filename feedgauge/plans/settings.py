"""Shared settings for the predefined queries, based on the autumn 2024 feed experiment."""

from datetime import date

from feedgauge.periods import Period

HISTORY_WEEK = Period(date(2024, 9, 20), date(2024, 9, 26))
EXPERIMENT_WEEK = Period(date(2024, 9, 27), date(2024, 10, 3))
BOTH_WEEKS = Period.covering(HISTORY_WEEK, EXPERIMENT_WEEK)
RUN_DATE = date(2024, 10, 4)

CONTROL_GROUP = 0
# Groups 0 and 1 were left untreated; group 3 got a larger like button and group 2 a new ranking.
UNTREATED_GROUPS = (0, 1)
BUTTON_TEST_GROUPS = (0, 3)
RANKING_TEST_GROUPS = (1, 2)
GROUP_PAIRS = (BUTTON_TEST_GROUPS, RANKING_TEST_GROUPS)

SEED = 42
