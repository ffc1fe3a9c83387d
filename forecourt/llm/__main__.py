"""Command-line entry point for corpus reports: ``python -m forecourt.llm <report> <data_dir>``."""

from forecourt.cli import main
from forecourt.llm import queries

REPORTS = (
    queries.embedding_near_duplicates,
    queries.simhash_near_duplicates,
    queries.repeated_passage_removal,
    queries.repeated_byte_removal,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.sequence_packing,
    queries.license_labels,
    queries.hard_negative_triples,
    queries.benchmark_search,
)

if __name__ == "__main__":
    main(None, *REPORTS)
