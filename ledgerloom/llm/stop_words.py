"""Stop word lists by language."""

# The most common articles, prepositions, conjunctions and auxiliary verbs in each language.
_WORD_LISTS = {
    "de": "als auch auf das dem den der des die ein eine einen für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be by for from had has have in is it not of on or that the this to was were with",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "it": "che con del della di e è gli il in la non per un una",
    "nl": "dat de een en het in is met niet op te van voor zijn",
    "pt": "a com da de do e em não o os para que um uma",
    "vi": "các cho có của đã được không là một những trong và với",
}

STOP_WORDS_BY_LANGUAGE = {
    language: frozenset(words.split()) for language, words in _WORD_LISTS.items()
}
STOP_WORDS = frozenset().union(*STOP_WORDS_BY_LANGUAGE.values())
