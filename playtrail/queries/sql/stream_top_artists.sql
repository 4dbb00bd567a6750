SELECT listener_id, chart_rank, name AS artist, plays FROM $ranked_chart WHERE chart = 'artist' AND chart_rank <= 5
