"""Training-data preparation: scoring, filtering, de-duplication, privacy,
sharding, chat formatting and packing of large text corpora."""
