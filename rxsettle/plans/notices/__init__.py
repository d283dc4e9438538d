"""Notices (MRN) that inform manufacturers of the claims on which they owe a refund."""
