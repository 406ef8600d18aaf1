"""Training-corpus operators: near-duplicate groups, tokenizer output, toxicity
and quality filters, benchmark decontamination, chat formatting, web archives
and main-text extraction.

Each module holds one operator as a general DataFrame function; ``jobs`` reads
the tables of a folder and applies the operators with production parameters.
"""
