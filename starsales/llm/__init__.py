"""Preparing text for language-model training: filtering, de-duplication, safety scans, packing.

Every operator takes DataFrames and returns a DataFrame. Unless a function
says otherwise: a null text counts as empty, extra columns are ignored, an
empty table gives an empty result, and repeated rows are each judged.
"""
