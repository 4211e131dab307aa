"""Algorithms on the graph of native coin payments.

A payment is a transaction with a positive value between two different addresses. Iterative
algorithms checkpoint their state to the shared directory after each iteration and clean it up on
completion.
"""
