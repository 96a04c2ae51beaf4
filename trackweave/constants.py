"""Values fixed by the tracker and by the pipeline's own conventions."""

# Accounts whose issues and comments are left out of the analysis tables.
# Matching is exact: case-sensitive and without trimming.
BOT_LOGINS = ("dependabot[bot]", "GPUtester", "github-actions[bot]")

# Suffix that marks an automation account on the tracker.
BOT_SUFFIX = "[bot]"

# Tracker endpoints.
API_BASE = "https://api.tracker.example"

# Items per listing page requested from the tracker, and comments per thread page.
LISTING_PAGE_SIZE = 100
THREAD_PAGE_SIZE = 30

# Issue numbers in landing file names are zero-padded to at least this many digits.
FILE_NUMBER_WIDTH = 5

# Dimension of the issue text collection.
VECTOR_DIM = 768

# Default subject used by the collection's query and delete examples.
DEFAULT_SUBJECT = "history"

# Names of the nine reaction counters in tracker objects, and the column suffix
# each one gets in flat tables ('+1' and '-1' are not valid SQL names).
REACTION_KEYS = (
    ("total_count", "total_count"),
    ("+1", "plus1"),
    ("-1", "minus1"),
    ("laugh", "laugh"),
    ("hooray", "hooray"),
    ("confused", "confused"),
    ("heart", "heart"),
    ("rocket", "rocket"),
    ("eyes", "eyes"),
)
REACTION_SUFFIXES = tuple(s for _, s in REACTION_KEYS)
