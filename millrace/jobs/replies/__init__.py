"""Jobs that process logs from a hosted chat model: raw responses, streamed chunks and conversations."""
