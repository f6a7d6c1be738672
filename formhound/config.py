"""Constants that fix the meaning of the workload.

Each value here is part of the data format or the scoring rules: changing one changes results.
"""

# Label value the extractor writes for a PDF with editable fields, and the one for a PDF without.
FILLABLE = "Fillable PDF."
NOT_FILLABLE = "Not fillable."

# Words that keep the crawler away from page addresses when a site sets no list of its own.
DEFAULT_SKIP_WORDS = ("department", "spec", "council", "please", "311", "phone", "press", "release", "news")

# Width of the hashed term space and the minimum document frequency for a non-zero IDF.
NUM_FEATURES = 10000
MIN_DOC_FREQ = 5

# Minimum untrimmed text length (exclusive) for training rows and for scored rows.
TRAIN_MIN_LENGTH = 10
SCORE_MIN_LENGTH = 20

# Reproducible 70/30 split: a row is held out when md5(pdf_id || SPLIT_SALT) starts at or above SPLIT_CUTOFF.
SPLIT_SALT = ":100"
SPLIT_CUTOFF = "b333"

# Classifier settings: ridge penalty, iteration cap and decision threshold.
REG_PARAM = 0.3
MAX_ITER = 20
THRESHOLD = 0.5

# Pages of text read from each file.
MAX_PAGES = 10

# Stand-in file format: magic first line, field-count line prefix and page separator.
FORMDOC_MAGIC = "FORMDOC1"
FORMDOC_FIELDS_PREFIX = "fields="
PAGE_SEPARATOR = "\f"

# Index column that pandas-written Parquet files carry and that means nothing.
STORED_INDEX_COLUMNS = ("__index_level_0__",)
