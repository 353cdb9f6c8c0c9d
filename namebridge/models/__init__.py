"""Trainable models: entity recognizer, entity linker, entity classifier and word vectors."""
