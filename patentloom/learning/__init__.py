"""Machine learning models trained on the patent records. All random operations are seeded."""
