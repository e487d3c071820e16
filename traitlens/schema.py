"""Table schemas, file schemas and feature names shared across jobs."""

from typing import NamedTuple

ID = "vlog_id"

# Maps each trait name, as written in files and reports, to its score column.
TRAITS = {"Extr": "extr", "Agr": "agr", "Cons": "cons", "Emot": "emot", "Open": "opn"}
SCORES = tuple(TRAITS.values())

# A vlogger counts as labeled when this score is present, regardless of the other four.
LABEL = "extr"

# Midpoint of the 1 to 7 rating scale.
NEUTRAL_SCORE = 4.0

MEASUREMENTS = (
    "time_speaking",
    "pause_len",
    "turn_rate",
    "voice_rate",
    "pitch_mean",
    "pitch_sd",
    "energy_mean",
    "energy_sd",
    "motion_mean",
    "motion_entropy",
    "face_share",
    "bit_rate",
    "sample_khz",
)
STYLE_FEATURES = ("sum_i", "prop_i", "sum_you", "prop_you", "prop_you_i", "prop_sw")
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
POLARITY_FEATURES = (
    "num_neg",
    "num_pos",
    "npos_to_npsng",
    "prop_negative",
    "prop_positive",
)
TEXT_FEATURES = STYLE_FEATURES + EMOTIONS + POLARITY_FEATURES

FEATURE_GROUPS = {
    "gender": ("gender",),
    "audiovisual": MEASUREMENTS,
    "style": STYLE_FEATURES,
    "sentiment": EMOTIONS + POLARITY_FEATURES,
}
FEATURES = tuple(feature for group in FEATURE_GROUPS.values() for feature in group)

# Reference category for gender, encoded as 0; every other value is encoded as 1.
BASE_GENDER = "Male"

TABLE_SCHEMAS = {
    "transcripts": "file_path string, vlog_id string, text string, modified_at timestamp",
    "vloggers": "vlog_id string, gender string",
    "trait_scores": "vlog_id string, " + ", ".join(f"{name} double" for name in SCORES),
    "audiovisual": "vlog_id string, "
    + ", ".join(f"{name} double" for name in MEASUREMENTS),
    "side_files": "file_path string, kind string, body string, modified_at timestamp",
    "stop_words": "word string, lexicon string",
    "emotion_lexicon": "word string, sentiment string",
    "polarity_lexicon": "word string, sentiment string",
    "valence_lexicon": "word string, valence int",
    "documents": "doc_id bigint, text string",
}

# Maps each word list type to its table or file name.
WORD_LIST_TABLES = {
    "stop": "stop_words",
    "emotion": "emotion_lexicon",
    "polarity": "polarity_lexicon",
    "valence": "valence_lexicon",
}


class FileColumn(NamedTuple):
    """Column mapping for a delimited file: source header, target column name and data type."""

    header: str
    name: str
    type: str


ID_COLUMN = FileColumn("vlogId", ID, "string")
GENDER_FILE = (ID_COLUMN, FileColumn("gender", "gender", "string"))
SCORE_FILE = (
    ID_COLUMN,
    *(FileColumn(trait, name, "double") for trait, name in TRAITS.items()),
)


def measurement_file_columns(
    measurements: tuple[str, ...] = MEASUREMENTS,
) -> tuple[FileColumn, ...]:
    """Return the columns of a measurement file, whose header uses dots instead of underscores."""
    value_columns = (
        FileColumn(name.replace("_", "."), name, "double") for name in measurements
    )
    return (ID_COLUMN, *value_columns)
