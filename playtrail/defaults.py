"""Default settings, used unless a listener or caller overrides them."""

TIME_ZONE = "Europe/London"
SNAPSHOT_SIZE = 200
PAGE_SIZE = 50
TOP_N = 10
SUMMARY_TOP_N = 5

POLL_INTERVAL_SECONDS = 30 * 60
POLL_DELAY_SECONDS = 2 * 60
SESSION_GAP_SECONDS = 30 * 60
