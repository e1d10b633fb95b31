"""Default analysis parameters. Each can be overridden through an argument of the functions that use it."""

# Invalid publisher names produced by malformed records.
JUNK_SOURCES = ("460.0",)

# Publishers that flag every article as top, so top and non-top articles cannot be compared.
ALWAYS_TOP_SOURCES = ("Zelvikar Sport",)

# Publishers whose article is reported if it has the highest reaction count overall.
RECORD_SOURCES = ("Orvane News Network",)

# Boilerplate bigrams that publishers append to their titles.
BLOCKED_BIGRAMS = ("varnholt ledger", "brellin quay", "quay gazette")

# The categories of the emotion lexicon.
EMOTIONS = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "negative",
    "positive",
    "sadness",
    "surprise",
    "trust",
)

CONFIDENCE = 0.99

# Top-N limits for the rankings of title words, title bigrams and words per sentiment.
TITLE_WORDS = 200
TITLE_BIGRAMS = 50
SENTIMENT_WORDS = 20

# Weight of the most frequent term in a word cloud, and the axis limits of a radar chart.
CLOUD_SCALE = 180.0
RADAR_MAX = 2.5
RADAR_MIN = 0.0

# Train/test split date: classifiers are trained on articles published before it and tested on the rest.
TEST_FROM = "2024-04-22"

# Regularization strength for each classifier's word weights, selected by plans.models.tune_word_penalty.
INTEREST_WORD_PENALTY = 2
TOP_ARTICLE_WORD_PENALTY = 2

# Id of an example article to explain in addition to the articles that have later snapshots.
EXAMPLE_ARTICLE = 1890
