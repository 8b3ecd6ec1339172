"""Operators for preparing language-model training data.

Each module holds one operator on ordinary DataFrames: ``neighbours``,
``simhash``, ``quality``, ``pieces``, ``chat``, ``decontaminate``,
``personal_data``, ``licenses``, ``language`` and ``wrappers``. ``queries`` binds
them to the tables of a corpus folder. ``components`` labels connected groups.
"""
