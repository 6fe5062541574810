"""Training-data operators over document tables: language, quality and toxicity
scores, personal data, duplicates, decontamination and tokenisation."""
