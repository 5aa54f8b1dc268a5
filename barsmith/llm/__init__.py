"""Preparation of text corpora for language-model training.

Each module holds one operator over documents or web pages; ``jobs`` applies
them to the tables of a folder.  Nothing else in the library imports this
package.
"""
