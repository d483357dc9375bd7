"""Lightweight English NLP: sentence splitting, stop word removal, lemmatisation and named entity extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollferry.functions.text import WORD, single_spaced

# Function words with no topical meaning. One- and two-letter words are already filtered out by length.
STOP_WORDS = """
    about above after again against all also and any are because been before being below between both but can
    could did does doing down during each either few for from further had has have having her here hers him his
    how however into its itself just may might more most much must neither nor not now off once only other our
    ours out over own same shall she should some such than that the their theirs them then there these they this
    those through too under until upon very was were what when where whether which while who whom why will with
    within without would yes you your yours
""".split()

# Matches a whole alphanumeric token of three or more characters with at least one letter.
LONG_WORD = r"(?<![\p{L}\p{N}])(?=\p{N}*+\p{L})[\p{L}\p{N}]{3,}+"

# Words that look inflected but are their own lemma.
UNINFLECTED = """
    always analytics anything atlas bias building ceiling chaos diabetes economics electronics ethics evening
    everything housing hundred indeed lens logistics mathematics means morning news nothing ongoing perhaps physics
    politics sacred series sibling something sometimes species statistics towards wedding wellbeing whereas
""".split()

# Maps irregular inflections to their lemmas.
IRREGULAR = dict(pair.split(":") for pair in """
    added:add adding:add agreed:agree analyses:analysis bought:buy brought:bring built:build buses:bus
    children:child chose:choose chosen:choose created:create creating:create crises:crisis criteria:criterion
    disagreed:disagree feet:foot felt:feel focused:focus found:find gases:gas gave:give given:give goes:go going:go
    gone:go grew:grow grown:grow guaranteed:guarantee held:hold kept:keep knew:know known:know leaves:leave
    lives:life lost:lose made:make meant:mean men:man met:meet paid:pay phenomena:phenomenon said:say seen:see
    sent:send sold:sell spent:spend taken:take teeth:tooth thought:think told:tell took:take understood:understand
    used:use using:use went:go wives:wife wolves:wolf women:woman written:write wrote:write
    """.split())

# (pattern, replacement) rules for regular inflections. The first rule that matches the whole word is applied.
_CONSONANT = "[b-df-hj-np-tv-z]"
SUFFIX_RULES = (
    (r"(.{2,})ie[sd]", "$1y"),
    (r"(.+(?:ss|x|zz|ch|sh))es", "$1"),
    (r"(.{2,}[^isu])s", "$1"),
    (rf"(.*eed|{_CONSONANT}*(?:ed|ing))", "$1"),
    (r"(.+([bdgmnprt]))\2(?:ed|ing)", "$1"),
    (
        rf"(.+(?:[cuv]|[^s]s|[^z]z|[adlr]g|[ae]ng|[bcdfgkptz]l|{_CONSONANT}(?:at|[aiu]r|[iu]d|in|ut)))(?:ed|ing)",
        "$1e",
    ),
    (rf"({_CONSONANT}+[aeiouy][b-df-hj-np-tv])(?:ed|ing)", "$1e"),
    (r"(.{3,})(?:ed|ing)", "$1"),
)

SENTENCE_BREAK = r"(?<=[.!?])\s+|[\r\n]+"
_CAPITALISED = r"\p{Lu}[\p{L}\p{M}-]++"
CAPITALISED_RUN = rf"(?<![\p{{L}}\p{{M}}\p{{N}}-]){_CAPITALISED}(?: {_CAPITALISED})*+"


def sentences(text: Column) -> Column:
    """Split text into sentences at terminal punctuation and line breaks, and normalise their whitespace."""
    segments = F.transform(F.split(text, SENTENCE_BREAK), single_spaced)
    return F.filter(segments, lambda segment: segment.rlike(WORD))


def content_words(text: Column) -> Column:
    """Tokenise text into lowercase words, excluding stop words, very short words and numbers."""
    return F.filter(
        F.regexp_extract_all(F.lower(text), F.lit(LONG_WORD), 0),
        lambda word: ~word.isin(STOP_WORDS),
    )


def lemma(word: Column) -> Column:
    """Lemmatise a lowercase word using fixed, context-independent rules."""
    irregular = F.try_element_at(
        F.map_from_arrays(F.lit(list(IRREGULAR)), F.lit(list(IRREGULAR.values()))), word
    )
    anchored_rules = [(rf"\A{pattern}\z", repl) for pattern, repl in SUFFIX_RULES]
    regular = [
        F.when(word.rlike(pattern), F.regexp_replace(word, pattern, repl))
        for pattern, repl in anchored_rules
    ]
    return F.coalesce(F.when(word.isin(UNINFLECTED), word), irregular, *regular, word)


def names(sentence: Column) -> Column:
    """Extract candidate named entities (sequences of capitalised words) from a sentence.

    The first word of a sentence is always capitalised, so it is included only if it starts a longer sequence and is
    not a stop word. An all-uppercase sentence yields no entities.
    """
    stop_word_pattern = rf"(?i:{'|'.join(STOP_WORDS)}|\p{{L}}{{1,2}})"
    first_word_pattern = (
        rf"\A\P{{L}}*+(?:{stop_word_pattern} |{_CAPITALISED}(?! \p{{Lu}}\p{{L}}))"
    )
    entities = F.regexp_extract_all(
        F.regexp_replace(sentence, first_word_pattern, ""), F.lit(CAPITALISED_RUN), 0
    )
    return F.when(sentence.rlike(r"\p{Ll}"), entities).otherwise(F.array())
