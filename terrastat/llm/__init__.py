"""Operations for preparing large text corpora for language-model training.

Every operator takes a documents DataFrame (an id column and a text column,
other columns are left alone) and keeps its own general interface;
``terrastat.llm.jobs`` applies them to the tables of a folder.
"""
