SELECT * FROM word_cloud_tips
