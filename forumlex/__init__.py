"""Word-frequency analytics for forum comments, on PySpark."""

from forumlex.functions.tokenizer import Tokenizer
from forumlex.operators.cleaning import kept_comments, rejected_comments, valid_comments
from forumlex.operators.comparison import compare_rankings
from forumlex.operators.ranking import top_words, word_frequencies

__all__ = [
    "Tokenizer",
    "compare_rankings",
    "kept_comments",
    "rejected_comments",
    "top_words",
    "valid_comments",
    "word_frequencies",
]
