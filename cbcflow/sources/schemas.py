"""Declared schemas of the raw feeds, so reads never infer types."""

from pyspark.sql import types as T

MEASUREMENTS = (
    "WBC", "LYMp", "NEUTp", "LYMn", "NEUTn", "RBC", "HGB",
    "HCT", "MCV", "MCH", "MCHC", "PLT", "PDW", "PCT",
)
DERIVED = ("mean_WBC_RBC", "std_WBC_RBC")
MODEL_INPUTS = MEASUREMENTS + DERIVED

_ts = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "blood_panels": _struct(
        [("index", T.LongType()), ("patient_id", T.LongType()), ("site_id", T.LongType()),
         ("analyzer", T.StringType()), ("collected_at", _ts), ("received_at", _ts),
         ("draw_date", T.StringType())]
        + [(m, T.DoubleType()) for m in MEASUREMENTS]
        + [("comment", T.StringType())]
    ),
    "diagnoses": _struct(
        [("index", T.LongType()), ("Diagnosis", T.StringType()),
         ("coded_by", T.StringType()), ("recorded_at", _ts)]
    ),
    "patients": _struct(
        [("patient_id", T.LongType()), ("home_site_id", T.LongType()), ("sex", T.StringType()),
         ("birth_year", T.IntegerType()), ("ethnic_group", T.StringType()),
         ("insurance", T.StringType()), ("postcode", T.StringType()), ("registered_at", _ts)]
    ),
    "sites": _struct(
        [("site_id", T.LongType()), ("site_code", T.StringType()), ("site_name", T.StringType()),
         ("region", T.StringType()), ("kind", T.StringType()), ("daily_capacity", T.IntegerType()),
         ("opened_at", _ts)]
    ),
    "panel_scores": _struct(
        [("score_id", T.LongType()), ("index", T.LongType()), ("model_name", T.StringType()),
         ("model_version", T.IntegerType()), ("predicted_label", T.StringType()),
         ("confidence", T.DoubleType()), ("p_anemia", T.DoubleType()), ("scored_at", _ts)]
    ),
    "panel_reviews": _struct(
        [("review_id", T.LongType()), ("score_id", T.LongType()), ("index", T.LongType()),
         ("reviewer_id", T.StringType()), ("reviewer_name", T.StringType()),
         ("status", T.StringType()), ("moderated_label", T.StringType()),
         ("reviewed_at", _ts), ("note", T.StringType())]
    ),
    "tuning_trials": _struct(
        [("run_id", T.StringType()), ("study", T.StringType()), ("tag", T.StringType()),
         ("trial", T.IntegerType()), ("started_at", _ts), ("duration_s", T.DoubleType()),
         ("status", T.StringType()), ("loss", T.DoubleType()),
         ("metrics", _struct([("accuracy", T.DoubleType()), ("f1_score", T.DoubleType()),
                              ("precision", T.DoubleType()), ("recall", T.DoubleType()),
                              ("fpr_female", T.DoubleType()), ("fpr_male", T.DoubleType())])),
         ("params", _struct([("C", T.DoubleType()), ("max_iter", T.IntegerType()),
                             ("penalty", T.StringType()), ("max_depth", T.IntegerType()),
                             ("learning_rate", T.DoubleType()), ("n_estimators", T.IntegerType())]))]
    ),
    "model_weights": _struct(
        [("model_name", T.StringType()), ("version", T.IntegerType()), ("stage", T.StringType()),
         ("registered_at", _ts), ("class_label", T.StringType()), ("term", T.StringType()),
         ("weight", T.DoubleType())]
    ),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a raw table."""
    return SCHEMAS[name]
