"""Plans: the feed loads, the models and the end-to-end jobs composed from operators."""
