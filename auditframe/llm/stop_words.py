"""Stop words that appear in almost all natural-language prose."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries of each language.
_BY_LANGUAGE = {
    "English": "a an and are as at be by for from have he in is it not of on that the this to was "
    "we with you",
    "French": "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur "
    "un une",
    "German": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "Spanish": "al con de del el en es la las lo los no para por que se su un una y",
}

# Include both the lowercase and the capitalised (sentence-initial) form of each word.
STOP_WORDS = tuple(
    sorted(
        {
            variant
            for words in _BY_LANGUAGE.values()
            for word in words.split()
            for variant in (word, word.capitalize())
        }
    )
)
