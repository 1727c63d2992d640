"""Preparing large text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame that
names its id and text columns and returns its own result columns, whatever
else the input carries. `queries` applies each operator to a folder of tables.
"""
