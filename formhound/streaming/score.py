"""Documents scored as they arrive, with a saved classifier and its saved IDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formhound.config import SCORE_MIN_LENGTH
from formhound.operators import clean, scoring
from formhound.operators.scoring import SavedClassifier


def scored_stream(doc_stream: DataFrame, model: SavedClassifier, stop_words: Sequence[str],
                  min_length: int = SCORE_MIN_LENGTH) -> DataFrame:
    """(pdf_id, pdf_url, prediction, prob) for every cleaned row; scoring is stateless and per row."""
    kept = clean.filter_min_length(doc_stream, min_length)
    return scoring.score_documents(kept, model, stop_words).select("pdf_id", "pdf_url", "prediction", "prob")
