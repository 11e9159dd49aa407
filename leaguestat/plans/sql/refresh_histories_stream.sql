{refresh_histories}
