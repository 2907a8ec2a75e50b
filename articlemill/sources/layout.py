"""File and folder names for pipeline inputs and outputs under a data root."""

#: Raw JSON Lines inputs: text file names, or ``file_name`` values in the raw lines table.
RAW_FILE = "{name}.txt"
RAW_TRAINING_FILES = ("orig_train",)
RAW_HELDOUT_FILES = ("orig_val", "orig_test")

COUNTED_FOLDER = "counted"
COUNTED_FILE = "countedTokens.txt"
HELDOUT_COUNTED_FOLDER = "counted_heldout"
HELDOUT_COUNTED_FILE = "countedHeldoutTokens.txt"

SELECTED_FILE = "selectedSamples.txt"
FUNNEL_LOG = "filterLog.txt"

#: Splits are written to ``splits/split=<name>``, and optionally as single ``<name>.txt`` files.
SPLITS_FOLDER = "splits"
SPLIT_FILE = "{split}.txt"

#: The release is written to ``processed/basic`` as ``parts/split=<name>`` and ``<name>.json``.
RELEASE_FOLDER = "processed/basic"
RELEASE_PARTS = "parts"
RELEASE_FILE = "{split}.json"

#: Alternative section layouts. Each is a data root containing an ``article_sections`` table.
SECTION_SPLITS_ROOT = "section_splits"
SHARDS_ROOT = "shards"

#: Labelled sections are written to ``processed/sections/parts/split=<name>``.
SECTIONS_FOLDER = "processed/sections"

#: Audit outputs: a table of violations, and a report of their counts with one JSON line per split.
AUDIT_FOLDER = "audit"
AUDIT_REPORT = "auditReport.txt"

#: An end-to-end run writes each stage's output to ``stages/<name>``.
STAGES_FOLDER = "stages"

#: A run on full records writes its tables to ``records/<name>``.
RECORDS_FOLDER = "records"

REPORT_FILE = "analysis_{split}.txt"
FILTERED_REPORT_FILE = "analysis_filtered_{split}.txt"

#: Steps that read raw lines write ``output=articles`` and ``output=quarantine`` partitions.
OUTPUT_COLUMN = "output"
ARTICLES_OUTPUT = "articles"
QUARANTINE_OUTPUT = "quarantine"
