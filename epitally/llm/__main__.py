"""``python -m epitally.llm``: run one of the corpus reports."""

from epitally.cli import main
from epitally.llm import queries

COMMANDS = (
    queries.crawl_revisits,
    queries.page_texts,
    queries.language_predictions,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.contamination_report,
    queries.personal_data_report,
    queries.toxicity_scores,
    queries.spelling_variants,
    queries.collocations,
    queries.token_count_report,
    queries.token_digests,
)

if __name__ == "__main__":
    main(commands=COMMANDS)
