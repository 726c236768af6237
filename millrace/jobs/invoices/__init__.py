"""Document retrieval, question answering and invoice parsing jobs."""
