"""Batch implementations of the seven business procedures.

Each procedure has two phases. Validation assigns every call the outcome it would have if calls ran
sequentially in ``cmd_seq`` order. The write phase then applies the changes of the accepted calls.
"""
