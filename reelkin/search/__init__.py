"""Cosine similarity search that avoids materialising the all-pairs matrix.

Use :mod:`.neighbours` for top-k search, :mod:`.pairs` for pairs above a threshold and :mod:`.texts`
for long texts. The first two choose among these strategies based on the measured input size:

- :mod:`.blocks` multiplies query batches by candidate vectors over a small vocabulary;
- :mod:`.tiles` prunes those vectors when there are too many to broadcast;
- :mod:`.splitting` splits a large vocabulary into common and rare terms;
- :mod:`.postings` joins on the rare terms;
- :mod:`.shortlists` extends that join with the few groups that can reach the top k on common terms.

Long texts are routed by :mod:`.cells` and scored by :mod:`.text_vectors`.
"""
