"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.analytics import (
    activity,
    centrality,
    keywords,
    phrases,
    quality,
    scores,
    trends,
    vocabulary,
)
from forumlex.corpus import read_kept, read_untokenized, read_valid
from forumlex.sources.tables import read_word_list


def tokenizer_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links, short words and stop words discarded per year and subreddit."""
    return quality.count_discarded_tokens(read_valid(spark, data_dir))


def subreddit_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subreddits that are split across ranking groups by spelling variants of their name."""
    return quality.find_spelling_variants(read_untokenized(spark, data_dir))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that rank among the top words of too many groups to be informative."""
    return quality.stop_word_candidates(read_kept(spark, data_dir))


def year_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments whose ranking year differs from their creation year."""
    return quality.year_mismatches(read_untokenized(spark, data_dir))


def top_word_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each top word's occurrences that comes from its most frequent author."""
    return quality.top_word_concentration(read_kept(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words by TF-IDF per year and subreddit."""
    return keywords.distinctive_words(read_kept(spark, data_dir))


def overused_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all words that a subreddit uses significantly more than the rest of the forum."""
    return keywords.overused_words(read_kept(spark, data_dir))


def top_words_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top words by distinct authors and comments, so bot repetition cannot inflate them."""
    return keywords.top_words_by_reach(read_kept(spark, data_dir))


def word_home_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three subreddits that use each word most."""
    return keywords.word_home_subreddits(read_kept(spark, data_dir))


def top_word_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top word with the highest-scoring comment in its group that contains it."""
    return keywords.top_word_examples(read_valid(spark, data_dir))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each subreddit's keywords by TextRank centrality."""
    return centrality.rank_keywords_by_centrality(read_kept(spark, data_dir))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams and trigrams per year and subreddit."""
    return phrases.top_phrases(read_kept(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score frequent bigrams by pointwise mutual information."""
    return phrases.find_collocations(read_kept(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that frequently occur in the same comment, with their lift."""
    return phrases.word_cooccurrence(read_kept(spark, data_dir))


def vocabulary_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each group's lexical diversity and the coverage of its top ten words."""
    return vocabulary.vocabulary_richness(read_kept(spark, data_dir))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each subreddit's word distribution."""
    return vocabulary.vocabulary_drift(read_kept(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new words in each subreddit's vocabulary per year."""
    return vocabulary.vocabulary_growth(read_kept(spark, data_dir))


def most_active_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten subreddits with the most comments in each year."""
    return activity.most_active_subreddits(read_kept(spark, data_dir))


def subreddit_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subreddit's year-over-year comment growth and activity status."""
    return activity.yearly_change(read_untokenized(spark, data_dir))


def top_word_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year changes in each subreddit's top ten words."""
    return trends.top_word_turnover(read_kept(spark, data_dir))


def rising_and_falling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words whose overall relative frequency rose or fell most in each year."""
    return trends.rising_and_falling_words(read_kept(spark, data_dir))


def word_origin_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each word first appeared and how quickly other subreddits adopted it."""
    return trends.word_origin_and_spread(read_kept(spark, data_dir))


def watch_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled yearly time series for each word on the analyst's watch list."""
    watch_words = read_word_list(spark, data_dir, "watch")
    return trends.watch_word_trends(read_kept(spark, data_dir), watch_words)


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of scores per year and subreddit."""
    return scores.score_quantiles(read_untokenized(spark, data_dir))


def word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's mean comment score with the mean of the groups it appears in."""
    return scores.word_scores(read_kept(spark, data_dir))
