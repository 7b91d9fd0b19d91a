"""Operations on text corpora, conversations, embeddings and web pages that
prepare training data for language models."""
