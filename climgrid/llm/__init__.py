"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables with production settings.
Text operators read every document whole. Missing texts count as empty unless
an operator's docstring says otherwise.
"""
